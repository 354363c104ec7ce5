"""Numbered commits in a shared folder, each written once.

A commit is a small JSON file.  It is written under a temporary name and then renamed
to its number, which fails if another writer has taken that number.  So readers see a
commit whole or not at all, and two writers never both succeed.  The file system must
be one whose rename is atomic (HDFS, for instance).
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CommitLog:
    """The commits below one folder; files are reached as Spark itself reaches them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._java = spark.sparkContext._gateway
        self._folder = folder
        self._files = self._path("").getFileSystem(self._conf)
        self._read: dict[int, dict] = {}

    def _path(self, name: str):
        return self._hadoop.Path(f"{self._folder}/{name}")

    def numbers(self) -> list[int]:
        """All commits, oldest first."""
        if not self._files.exists(self._path("")):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._path(""))]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def read(self, number: int) -> dict:
        if number not in self._read:
            stream = self._files.open(self._path(f"{number:012d}.json"))
            try:
                text = self._java.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            self._read[number] = json.loads(text)
        return self._read[number]

    def create(self, number: int, content: dict) -> bool:
        """Write commit ``number``; False if it is taken."""
        draft, final = self._path(f"draft-{uuid.uuid4().hex}"), self._path(f"{number:012d}.json")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self._conf)
        keep = self._java.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            context.rename(draft, final, keep)
        except Py4JJavaError as error:
            self._files.delete(draft, False)
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def exists(self, folder: str) -> bool:
        """Whether a data folder is there."""
        return self._files.exists(self._hadoop.Path(folder))

    def remove(self, folder: str) -> None:
        """Delete a data folder with all its files."""
        self._files.delete(self._hadoop.Path(folder), True)
