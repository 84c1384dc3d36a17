"""Versioned model storage with completion markers.

Each saved model gets its own directory ``<root>/v<version>/model``; a marker
file ``<root>/v<version>/_COMMITTED`` is written only after the model itself,
so a reader never picks a half-written version, and no earlier version is ever
overwritten. Readers take the newest version that has a marker.

Paths go through Hadoop's file system API, so the root can be on any store
Spark can write to.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from roomsense.schema import MODEL_VERSION_SCHEMA

MARKER = "_COMMITTED"


@dataclass(frozen=True)
class SavedVersion:
    version: int
    path: str
    info: dict


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _dir(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def versions(self, committed_only: bool = True) -> list[int]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("v") and name[1:].isdigit()):
                continue
            v = int(name[1:])
            if not committed_only or self._fs.exists(self._Path(f"{self._dir(v)}/{MARKER}")):
                found.append(v)
        return sorted(found)

    def next_version(self) -> int:
        all_versions = self.versions(committed_only=False)
        return (all_versions[-1] + 1) if all_versions else 1

    def save(self, model: PipelineModel, info: dict, version: int | None = None) -> SavedVersion:
        """Save ``model`` as a new version; an existing version is never replaced."""
        v = self.next_version() if version is None else version
        d = self._dir(v)
        if self._fs.exists(self._Path(d)):
            raise FileExistsError(f"model version {v} already exists at {d}")
        model.write().save(f"{d}/model")
        record = dict(info, version=v, saved_at=datetime.now(timezone.utc).isoformat())
        part = self._Path(f"{d}/{MARKER}.part")
        out = self._fs.create(part, False)
        out.write(bytearray(json.dumps(record).encode("utf-8")))
        out.close()
        self._fs.rename(part, self._Path(f"{d}/{MARKER}"))
        return SavedVersion(v, f"{d}/model", record)

    def saved_by(self, run: str, batch_id: int) -> int | None:
        """The committed version that a streaming run saved for a micro-batch.

        A run saves its batches in order, so only its newest version can belong
        to a batch that is processed again.
        """
        for v in reversed(self.versions()):
            info = self.info(v)
            if info.get("run") == run:
                return v if info.get("batch_id") == batch_id else None
        return None

    def load(self, version: int) -> PipelineModel:
        return PipelineModel.load(f"{self._dir(version)}/model")

    def info(self, version: int) -> dict:
        stream = self._fs.open(self._Path(f"{self._dir(version)}/{MARKER}"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return json.loads("\n".join(lines))
        finally:
            stream.close()

    def newest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_table(self) -> DataFrame:
        """Committed linear versions in the shape of the model_versions table."""
        rows = []
        for v in self.versions():
            i = self.info(v)
            if "coefficients" not in i:
                continue
            rows.append(
                (
                    v,
                    datetime.fromisoformat(i["saved_at"]),
                    i.get("algorithm", "LR"),
                    list(i["feature_names"]),
                    [float(c) for c in i["coefficients"]],
                    float(i["intercept"]),
                    float(i.get("threshold", 0.5)),
                    int(i.get("train_rows", 0)),
                    True,
                )
            )
        return self.spark.createDataFrame(rows, MODEL_VERSION_SCHEMA)
