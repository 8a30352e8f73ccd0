"""A directory-based catalog of Parquet tables that jobs read from and publish to.

Raw tables land at ``<folder>/<name>.parquet``. Jobs never modify or delete files. They write new
Parquet directories and then a small manifest, ``_versions/<n>.json``, that lists each table's
directories. Multi-table commits are therefore atomic, and an aborted job leaves tables unchanged.
A catalog supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from datetime import UTC, datetime
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from termloom.policy import Policy
from termloom.schemas import APPENDED_SCHEMAS, BUILD_TABLES, LOGS, TABLE_SCHEMAS
from termloom.sources.files import Location, OwnedFolder, fingerprint
from termloom.sources.layouts import MIRRORS, Bucketed, get_layout, get_table_splits
from termloom.sources.measures import write_with_metrics
from termloom.sources.scratch import application_folder, run_all
from termloom.sources.text_files import write_text_files
from termloom.vocabulary import CachedExpansions, InvertedIndex, Vocabulary

log = logging.getLogger(__name__)

_SCHEMAS = TABLE_SCHEMAS | APPENDED_SCHEMAS
_MIRROR_TO_TABLE = {mirror: table for table, mirror in MIRRORS.items()}
_FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_size")


class Catalog:
    """A snapshot of the tables in a directory, taken when the catalog is opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.version = self._latest_version()
        self._pointer = {"tables": {}, "marks": {}}
        if self.version:
            self._pointer = json.loads(self._pointer_file(self.version).read_text())
        self._opened: dict[str, DataFrame] = {}
        self._deliveries: dict[str, DataFrame] = {}
        self._base: Catalog | None = None

    @classmethod
    def for_output(cls, spark: SparkSession, folder: str | None) -> "Catalog":
        """Open the catalog in ``folder``, or a temporary one that lasts until application exit."""
        if not folder:
            folder = OwnedFolder(application_folder(spark), "output").path
            log.info(
                "no output folder given, keeping tables in %s until the run ends",
                folder,
            )
        return cls(spark, folder)

    @classmethod
    def for_update(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "Catalog":
        """Open the output catalog, falling back to ``data_dir`` for tables it does not have yet.

        Jobs that update tables use this to build on the previous job's output. Log tables still
        pick up new files that arrive in ``data_dir``.
        """
        catalog = cls.for_output(spark, output_dir)
        if catalog.folder.absolute() != Location(spark, data_dir).absolute():
            catalog._base = cls(spark, data_dir)
        return catalog

    @property
    def source(self) -> "Catalog":
        """The input catalog, or this catalog if there is no separate input directory."""
        return self._base or self

    def __contains__(self, name: str) -> bool:
        return self._holder(name)._has(name)

    def __getitem__(self, name: str) -> DataFrame:
        if (catalog := self._holder(name)) is not self:
            return catalog[name]
        if not self.has_written(name):
            return self._delivered(name)
        if name not in self._opened:
            self._opened[name] = self._read(name, self._parts(name))
        return self._opened[name]

    def get(self, name: str) -> DataFrame | None:
        return self[name] if name in self else None

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table, pruning partitions that cannot contain any key in ``keys_df``."""
        catalog = self._holder(name)
        if not catalog.has_written(name):
            return catalog[name]
        return catalog._read(name, catalog._parts_holding(name, keys_df))

    def has_written(self, name: str) -> bool:
        """Return whether the table or export was committed to this catalog, ignoring its base."""
        return name in self._pointer["tables"]

    def tables_with(self, column: str) -> list[str]:
        """Return the names of all tables written by jobs or streams that contain ``column``."""
        entries = self._pointer["tables"].items()
        names = {name for name, entry in entries if column in _get_schema(entry).names}
        names |= {
            tbl
            for tbl in APPENDED_SCHEMAS
            if tbl in self and column in self[tbl].columns
        }
        return sorted(names.union(self._base.tables_with(column) if self._base else ()))

    def deleted_users(self) -> DataFrame | None:
        """Union ``deleted_users`` from this catalog and its base. Return None if neither has it."""
        dfs = [
            cat["deleted_users"] for cat in self._folders() if cat._has("deleted_users")
        ]
        return reduce(DataFrame.union, dfs) if dfs else None

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table or export. Raises ``KeyError`` if it does not exist."""
        catalog = self._holder(name)
        if catalog.has_written(name):
            return [(catalog.folder / part).path for part in catalog._parts(name)]
        return [catalog._inbox(name).path]

    def superseded_paths(self) -> list[str]:
        """List unreferenced paths from earlier runs and aborted jobs, for the owner to clean up.

        Log files that a job has already ingested are listed in the ``<name>_taken`` table instead.
        """
        unused = []
        for name in self._pointer["tables"]:
            parts = set(self._parts(name))
            active_dirs = {part.rpartition("/")[0] for part in parts}
            stored_paths = [f"{name}/{child}" for child in (self.folder / name).names()]
            for folder in active_dirs.intersection(stored_paths):
                partitions = (
                    child for child in (self.folder / folder).names() if "=" in child
                )
                stored_paths += [f"{folder}/{partition}" for partition in partitions]
            unused += sorted(set(stored_paths) - parts - active_dirs)
            if name not in LOGS and (self.folder / f"{name}.parquet").exists():
                unused.append(f"{name}.parquet")
        return [(self.folder / part).path for part in unused]

    def mark(self, name: str) -> str | int | None:
        """Return the progress marker committed under ``name``, which a job can resume from."""
        return self._pointer["marks"].get(name)

    def edition(self, *names: str) -> str:
        """Return a fingerprint of the policy and the files of the given tables."""
        paths = [path for name in names if name in self for path in self.paths(name)]
        return sha256(
            f"{fingerprint(self.spark, paths)} {self._policy()}".encode()
        ).hexdigest()

    def vocabulary(self, index: "Catalog | None" = None) -> Vocabulary:
        """Load the vocabulary tables with the default policy and any ``policy.json`` overrides.

        Searches and builds reuse the inverted indexes and cached expansions stored here or in
        ``index``, provided their fingerprint matches the current tables and policy.
        """

        def find_cache_catalog(marker: str, *source_tables: str) -> Catalog | None:
            candidates = [
                cat for cat in (*self._folders(), index) if cat and cat.mark(marker)
            ]
            digest = self.edition(*source_tables) if candidates else None
            return next((cat for cat in candidates if cat.mark(marker) == digest), None)

        def load_inverted_index(name: str) -> InvertedIndex | None:
            cache = find_cache_catalog(f"{name}_postings", "concept")
            return cache and InvertedIndex(
                cache[f"{name}_words"], cache[f"{name}_pieces"]
            )

        def load_cached_expansions() -> CachedExpansions | None:
            cache = find_cache_catalog("root_expansions", *BUILD_TABLES)
            return cache and CachedExpansions(
                cache["expanded_roots"], cache["root_expansions"]
            )

        return Vocabulary(
            self, self._policy(), load_inverted_index, load_cached_expansions
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the files arriving in ``<name>.parquet`` as a stream with the declared schema."""
        landing = self._inbox(name)
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A glob matches either a single file or a directory, but bypasses a sink's metadata log.
        glob = self.folder / f"{{{name}.parquet}}"
        return reader.parquet(landing.path if name in APPENDED_SCHEMAS else glob.path)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Publish everything written in the block as the next version, if the block succeeds."""
        manifest = deepcopy(self._pointer)
        yield Commit(self, manifest)
        self._pointer_file(self.version + 1).create_text(json.dumps(manifest))
        self.version += 1
        self._pointer = manifest
        self._opened.clear()
        self._deliveries.clear()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and return a DataFrame that reads the written data."""
        with self.commit() as commit:
            return commit.replace(name, df)

    def _folders(self) -> list["Catalog"]:
        return [self, self._base] if self._base else [self]

    def _has(self, name: str) -> bool:
        return self.has_written(name) or self._has_delivery(name)

    def _has_delivery(self, name: str) -> bool:
        return name in self._deliveries or (self.folder / f"{name}.parquet").exists()

    def _holder(self, name: str) -> "Catalog":
        return (
            self._base
            if self._base and not self._has(_MIRROR_TO_TABLE.get(name, name))
            else self
        )

    def _parts(self, name: str) -> list[str]:
        return self._pointer["tables"][name]["parts"] if self.has_written(name) else []

    def _parts_holding(self, name: str, keys_df: DataFrame) -> list[str]:
        entry = self._pointer["tables"][name]
        return get_layout(name).holding(keys_df, entry["parts"], entry["splits"])

    def _inbox(self, name: str) -> Location:
        if not self._has_delivery(name):
            raise KeyError(f"no table {name!r} in {self.folder.path}")
        return self.folder / f"{name}.parquet"

    def _delivered(self, name: str) -> DataFrame:
        if name not in self._deliveries:
            reader = (
                self.spark.read.schema(_SCHEMAS[name])
                if name in _SCHEMAS
                else self.spark.read
            )
            # A sink's metadata log still lists files that were deleted after a job ingested them.
            reader = reader.option(
                "ignoreMissingFiles", self.has_written(f"{name}_taken")
            )
            self._deliveries.setdefault(name, reader.parquet(self._inbox(name).path))
        return self._deliveries[name]

    def _log_files(self, name: str) -> DataFrame | None:
        """Return the raw rows of a log table with their source file path and size."""
        catalogs = [self] if name in APPENDED_SCHEMAS else self._folders()
        sources = [cat for cat in catalogs if name in LOGS and cat._has_delivery(name)]
        dfs = [
            cat._delivered(name).select("*", *_FILE_METADATA_COLUMNS) for cat in sources
        ]
        return reduce(DataFrame.union, dfs) if dfs else None

    def _read(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given directories of a committed table, plus any log rows not yet ingested."""
        entry = self._pointer["tables"][name]
        folders = [self.folder / part for part in parts]
        df = get_layout(name).read(
            self.spark, folders, _get_schema(entry), entry["splits"]
        )
        if (new_df := self._log_files(name)) is None:
            return df
        if self.has_written(f"{name}_taken"):
            new_df = new_df.join(
                self[f"{name}_taken"], ["file_path", "file_size"], "left_anti"
            )
        if (
            "user_id" in new_df.columns
            and (deleted_df := self.deleted_users()) is not None
        ):
            new_df = new_df.join(
                deleted_df, expr("lower(user_id) = deleted_user"), "left_anti"
            )
        return df.union(new_df.select(*df.columns))

    def _policy(self) -> Policy:
        file = self.source.folder / "policy.json"
        return Policy(**json.loads(file.read_text())) if file.exists() else Policy()

    def _pointer_file(self, version: int) -> Location:
        return self.folder / "_versions" / f"{version:08d}.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if self._pointer_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class Commit:
    """The changes in one catalog version. Writes run eagerly and become visible atomically.

    Each table supports one change per commit. Different tables may be written concurrently.
    """

    def __init__(self, catalog: Catalog, manifest: dict):
        self._catalog = catalog
        self._tables = manifest["tables"]
        self._marks = manifest["marks"]

    def replace(self, name: str, df: DataFrame, **metrics: Column) -> DataFrame:
        """Overwrite the table with ``df``, record ``metrics`` and return the written rows."""
        self._take_up_files(name)
        write_table = partial(self._write, name, df, [], metrics)
        if name not in MIRRORS:
            return write_table()
        write_mirror = partial(self._write, MIRRORS[name], df, [], {})
        return run_all(self._catalog.spark, write_table, write_mirror)[0]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the added rows, first copying the table here if needed."""
        catalog = self._catalog
        if isinstance(get_layout(name), Bucketed):
            raise ValueError(f"the bucketed table {name} can only be replaced")
        if name in catalog and not catalog.has_written(name):
            self.replace(name, catalog[name])
        return self._write(name, df, self._tables.get(name, {}).get("parts", []), {})

    def rewrite(
        self, name: str, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``keys_df`` maps to by applying ``transform`` to their rows.

        Other partitions are neither read nor written. An unpartitioned table is fully rewritten.
        """
        catalog = self._catalog
        if not catalog.has_written(name):
            self.replace(name, transform(catalog[name]))
            return
        affected_parts = catalog._parts_holding(name, keys_df)
        retained_parts = sorted(set(catalog._parts(name)) - set(affected_parts))
        if retained_parts:
            self._write(
                name, transform(catalog._read(name, affected_parts)), retained_parts, {}
            )
            self._take_up_files(name)
        else:
            self.replace(name, transform(catalog[name]))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by ``key`` and delete the keys in ``removed`` that are not in ``df``."""
        if name not in self._catalog:
            self.replace(name, df)
            return
        keys = df.select(*key)
        keys = keys if removed is None else keys.union(removed.select(*key))
        self.rewrite(
            name, keys, lambda old: df.unionByName(old.join(keys, [*key], "left_anti"))
        )

    def replace_files(
        self, name: str, chunks: DataFrame, keep: Sequence[str] = ()
    ) -> str:
        """Write an export from ``chunks`` (``path``, ``piece``, ``text``) and return its directory.

        Supersedes the export's previous directories, except those whose basename is in ``keep``.
        """
        folder = self._new_folder(name)
        write_text_files(chunks, folder)
        retained = [
            part
            for part in self._catalog._parts(name)
            if part.rpartition("/")[2] in keep
        ]
        self._tables[name] = {"parts": [*retained, self._relative(folder)]}
        log.info("the export %s lies in %s", name, folder.path)
        return folder.path

    def add_files(self, name: str, chunks: DataFrame) -> str:
        """Write an export like :meth:`replace_files`, but retain all previous directories."""
        existing_dirs = {part.rpartition("/")[2] for part in self._catalog._parts(name)}
        return self.replace_files(name, chunks, keep=existing_dirs)

    def mark(self, name: str, value: str | int) -> None:
        """Set a progress marker that is committed atomically with the tables."""
        self._marks[name] = value

    def _take_up_files(self, name: str) -> None:
        """Record all raw files received so far for a log table as ingested."""
        if (raw_df := self._catalog._log_files(name)) is not None:
            files = raw_df.select("file_path", "file_size").distinct()
            self._write(f"{name}_taken", files, [], {})

    def _new_folder(self, name: str) -> Location:
        prefix = f"{self._catalog.version + 1:08d}-{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
        return OwnedFolder(self._catalog.folder / name, prefix)

    def _relative(self, folder: Location) -> str:
        return folder.path.removeprefix(f"{self._catalog.folder.path}/")

    def _write(
        self, name: str, df: DataFrame, retained: list[str], metrics: dict
    ) -> DataFrame:
        spark = self._catalog.spark
        layout = get_layout(name)
        splits = self._tables[name]["splits"] if retained else get_table_splits(spark)

        def write(output_df: DataFrame) -> DataFrame:
            folders = layout.write(output_df, self._new_folder(name), splits)
            parts = [*retained, *map(self._relative, folders)]
            self._tables[name] = {
                "parts": parts,
                "splits": splits,
                "schema": df.schema.jsonValue(),
            }
            return layout.read(spark, folders, df.schema, splits)

        return write_with_metrics(layout.arrange(df, splits), write, metrics)


def _get_schema(entry: dict) -> StructType:
    """Return the schema of a manifest entry, which is empty for an export."""
    return StructType.fromJson(entry["schema"]) if "schema" in entry else StructType()
