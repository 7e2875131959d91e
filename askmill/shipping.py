"""Distribute the library to executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from askmill.sources.folders import Folder
from askmill.workspace import make_unique_path

_ARCHIVE_NAME = "askmill-modules.zip"
_PACKAGE_DIR = Path(__file__).parent
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to executors via shared storage, once per session.

    Skipped if the library was loaded from an archive (e.g. ``--py-files``), as executors already have it.
    """
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            folder = Folder(spark, make_unique_path(spark, "library"))
            folder.add_bytes(_ARCHIVE_NAME, _build_archive())
            sc.addPyFile(f"{folder.full_path}/{_ARCHIVE_NAME}")


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
