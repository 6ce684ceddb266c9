"""Scratch space on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import logging
import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wardline.sources.files import Location, OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_lock = threading.Lock()
_run_folders: dict[tuple[str, str], OwnedFolder] = {}
_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """A new folder under `spark.checkpoint.dir`.

    Lazy results may read from it for as long as the program runs, so it is removed at exit.
    """
    with _lock:
        root = _shared_root(spark)
        run_key = (spark.sparkContext.applicationId, root)
        if run_key not in _run_folders:
            _run_folders[run_key] = Location(spark, root).new_folder("wardline")
            _run_folders[run_key].make_folder()
            register_exit_cleanup(
                _run_folders[run_key].remove, _run_folders[run_key].path
            )
    folder = Location(spark, _run_folders[run_key].path).new_folder(prefix)
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Remove the scratch folders created within this context when it exits."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def register_exit_cleanup(cleanup: Callable[[], None], resource_name: str) -> None:
    """Run `cleanup` at exit, logging a warning if it fails (e.g. Spark has already stopped)."""

    def try_cleanup() -> None:
        try:
            cleanup()
        except (Py4JError, PySparkException, OSError):
            _log.warning("Could not remove %s", resource_name)

    atexit.register(try_cleanup)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-"))
    return sc.getCheckpointDir()
