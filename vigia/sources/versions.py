"""Sets of tables that are replaced as a whole.

A location holds two versions of its tables at most. A new one is written beside the version in use
and takes its place by one small file, written last. Whoever reads the location meanwhile, or after the
writer stopped half-way, finds the old tables complete; the next writer replaces what was left behind.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vigia.session import file_names, write_empty_file

VERSIONS = ("version_a", "version_b")
_IN_USE = "_in_use-"


def _switches(spark: SparkSession, location: str) -> list[str]:
    return sorted(n for n in file_names(spark, location) if n.startswith(_IN_USE))


def version_in_use(spark: SparkSession, location: str) -> str | None:
    """The folder with the current tables of ``location``; None before the first version is complete."""
    switches = _switches(spark, location)
    return f"{location.rstrip('/')}/{switches[-1].split('-')[2]}" if switches else None


def version_to_write(spark: SparkSession, location: str) -> str:
    """The folder for the next version; tables in it are older than the current ones, or unfinished."""
    folders = [f"{location.rstrip('/')}/{v}" for v in VERSIONS]
    return folders[1] if version_in_use(spark, location) == folders[0] else folders[0]


def use_version(spark: SparkSession, location: str, folder: str) -> None:
    """Makes the tables in ``folder`` the current ones."""
    switches = _switches(spark, location)
    number = int(switches[-1].split("-")[1]) + 1 if switches else 1
    write_empty_file(spark, f"{location.rstrip('/')}/{_IN_USE}{number:012d}-{folder.rsplit('/', 1)[1]}")
