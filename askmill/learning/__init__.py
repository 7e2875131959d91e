"""Models trained on earlier years and evaluated on later, held-out years."""
