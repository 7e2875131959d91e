"""The asker-to-answerer graph. Algorithms take edges with ``source``, ``target`` and ``weight`` columns."""
