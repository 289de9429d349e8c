"""A manifest kept as one JSON object, {"processed_files": [paths]}."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from pagewise.sources.landing import read_json_manifest
from pagewise.sources.versioned import MANIFEST_SCHEMA, _fs, path_exists


class JsonManifest:
    """Reads and replaces a JSON manifest; it can stand in for a versioned manifest table.

    The object is one file by its format, so its paths (one per landed file) pass through the driver. The new object is
    written under another name first and then takes the place of the old one, so a reader finds either.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The paths, each once; none if the file or its list is missing. Fails on a file that can't be read."""
        return read_json_manifest(self.spark, self.path)

    def write(self, paths: DataFrame) -> str:
        fs, target = _fs(self.spark, self.path)
        _, fresh = _fs(self.spark, f"{self.path}.{uuid.uuid4().hex[:12]}")
        out = fs.create(fresh, False)
        try:
            out.write(b'{"processed_files": [')
            for i, row in enumerate(paths.select(*MANIFEST_SCHEMA.names).distinct().toLocalIterator()):
                out.write(bytearray((", " * bool(i) + json.dumps(row.path)).encode("utf-8")))
            out.write(b"]}")
        finally:
            out.close()
        jvm = self.spark.sparkContext._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        modes = self.spark.sparkContext._gateway.new_array(rename, 1)
        modes[0] = rename.OVERWRITE
        context.rename(fresh, target, modes)
        return self.path
