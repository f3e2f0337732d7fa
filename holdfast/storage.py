"""Output directories on the cluster's filesystem.

Outputs are written to a hidden staging path and committed by rename. Any visible output is therefore
complete, and an interrupted job can tell which of its outputs are done. This module never deletes data.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from contextlib import closing
from dataclasses import asdict, dataclass
from datetime import datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.literals import sql_name
from holdfast.session import shared_root


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def compute_fingerprint(df: DataFrame) -> str:
    """Return a row count and content hash as a string, independent of row order and file layout."""
    hash_columns = (
        F.to_json(sql_name(name)) if "map<" in dtype else sql_name(name)
        for name, dtype in df.dtypes
    )
    n_rows, digest = df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_columns).cast("decimal(28,0)"))
    ).first()
    return f"{n_rows} rows, digest {digest}"


@dataclass(frozen=True)
class Folder:
    """A path on any filesystem that Spark can write to."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Folder:
        """Return a unique path under the shared directory."""
        return cls(spark, shared_root(spark)) / f"{purpose}-{uuid4().hex}"

    @classmethod
    def output(
        cls, spark: SparkSession, path: str | os.PathLike | None, purpose: str
    ) -> Folder:
        """Return the given output path, or a new unique one if `path` is None."""
        return (
            cls.fresh(spark, purpose) if path is None else cls(spark, os.fspath(path))
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The glob-escaped path for Spark's readers."""
        return escape_glob(self.path)

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
        return self._hadoop()[1].toString()

    def names(self) -> list[str]:
        """Return the sorted names of committed entries, or an empty list if the directory doesn't exist."""
        file_system, path = self._hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Call `write_fn` on a staging path, then rename it to this path, which must not exist."""
        file_system, path = self._hadoop()
        if file_system.exists(path):
            raise FileExistsError(f"{self.path} already exists")
        staging = (
            Folder(self.spark, path.getParent().toString()) / f"_draft-{uuid4().hex}"
        )
        write_fn(staging)
        if file_system.exists(path) or not file_system.rename(
            staging._hadoop()[1], path
        ):
            raise FileExistsError(f"{self.path} was created by another job meanwhile")
        return self

    def ensure(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Like `create`, but skip the write if a previous attempt already committed the output."""
        return self if self.exists() else self.create(write_fn)

    def start_or_resume(
        self, settings: object, **inputs: DataFrame | str | None
    ) -> datetime:
        """Record the run's start time, settings and input fingerprints, and return the start time.

        A resumed run keeps its original start time. Raises `ValueError` if its settings or inputs have changed.
        """
        fingerprints = {
            name: compute_fingerprint(value) if isinstance(value, DataFrame) else value
            for name, value in inputs.items()
        }
        current_settings = json.loads(json.dumps(settings, default=asdict))
        metadata = {
            "started_at": datetime.now().isoformat(timespec="seconds"),
            "settings": current_settings,
            "inputs": fingerprints,
        }
        saved_run = (
            (self / "about")
            .ensure(lambda staging: staging.write_json("run.json", metadata))
            .read_json("run.json")
        )
        if saved_run["settings"] != current_settings:
            raise ValueError(
                f"{self.path} holds a run with other settings; choose another output folder"
            )
        if changed := [
            name
            for name, fingerprint in fingerprints.items()
            if saved_run.get("inputs", {}).get(name) != fingerprint
        ]:
            raise ValueError(
                f"{self.path} holds a run with other inputs ({', '.join(changed)}); choose another folder"
            )
        return datetime.fromisoformat(saved_run["started_at"])

    def read_table(self, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.pattern, "parquet", schema)

    def write_table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `df` to this path as Parquet and return the written table."""
        self.create(
            lambda staging: df.write.parquet(staging.path, partitionBy=partition_by)
        )
        return self.read_table(df.schema)

    def ensure_table(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the table at this path, building and writing it first if it doesn't exist."""
        return self.read_table() if self.exists() else self.write_table(build_fn())

    def read_json(self, name: str):
        file_system, path = (self / name)._hadoop()
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, value: object) -> None:
        self.write_file(name, json.dumps(value, ensure_ascii=False, indent=2).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Atomically write or replace a small file in this directory, so readers never see a partial file."""
        (file_system, path), (_, staging) = (self / name)._hadoop(), (
            self / f"_draft-{uuid4().hex}"
        )._hadoop()
        if path.toUri().getScheme() == "file":
            # Hadoop's local overwrite isn't atomic: the file is briefly missing between delete and rename.
            local_staging = Path(staging.toUri().getPath())
            local_staging.parent.mkdir(parents=True, exist_ok=True)
            local_staging.write_bytes(content)
            local_staging.replace(path.toUri().getPath())
            return
        with closing(file_system.create(staging)) as stream:
            stream.write(content)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(path.toUri(), file_system.getConf()).rename(
            staging, path, rename_options
        )

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(path)
