"""Sets of stored tables that readers see change together.

Every version of a set has its own folder with one Parquet table each. When all
of them are written, a manifest that names their folders is put in place in one
step; until then, and if a run breaks off, readers keep the version before.
Tables that a new version leaves as they were are named again, not copied.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame

from larder.plans.store import Store


class PublishedSet:
    """A named set of tables in a store, read as one version."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.spark = store.spark
        self.root = store.path(name)

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join((self.root, *parts)))

    def _fs(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the version in use, 0 if none was published."""
        fs, folder = self._fs(), self._path("manifests")
        if not fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return max((int(m[1]) for m in (re.fullmatch(r"(\d+)\.json", n) for n in names) if m), default=0)

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        """Folders of every table, relative to the set, in one version (the one in use)."""
        version = self.version() if version is None else version
        if not version:
            return {}
        text = self.spark.read.text(self._path("manifests", f"{version}.json").toString(), wholetext=True)
        return json.loads(text.first()["value"])

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """One table of the set."""
        return self._open(self.manifest(version)[table])

    def _open(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def read_all(self) -> dict[str, DataFrame]:
        """All tables, of one version even while another is being published."""
        return {name: self._open(folders) for name, folders in self.manifest().items()}

    def publish(self, tables: dict[str, DataFrame], keep: bool = False, more: dict[str, DataFrame] | None = None) -> int:
        """Write the tables and switch readers over to them; returns the new version's number.

        ``more`` holds rows that are added to tables of the version before. With
        ``keep``, its other tables stay in the set as well. Of two runs that
        publish at once, one fails.
        """
        before, more = self.version(), more or {}
        old = self.manifest(before)
        folders = {name: list(of) for name, of in old.items() if keep or name in more}
        data = f"data/{uuid.uuid4().hex}"
        for name, df in (tables | more).items():
            df.write.parquet(f"{self.root}/{data}/{name}")
            folders[name] = (folders.get(name, []) if name in more else []) + [f"{data}/{name}"]
        fs, draft = self._fs(), self._path("drafts", f"{uuid.uuid4().hex}.json")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(folders, indent=1).encode()))
        out.close()
        fs.mkdirs(self._path("manifests"))
        if not fs.rename(draft, self._path("manifests", f"{before + 1}.json")):
            raise RuntimeError(f"version {before + 1} of {self.root} was published by another run")
        return before + 1
