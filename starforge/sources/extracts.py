"""Read a folder of extracts stored as Parquet tables or landed files."""

import json
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from starforge.files import Folder
from starforge.operators.dedup import keep_first, keep_last
from starforge.parallel import OnceCache, run_concurrently
from starforge.session import materialize, configure_session, scratch_folder
from starforge.sources.landing import read_csv_extract, read_rate_responses
from starforge.sources.layouts import LAYOUTS, ROW_NO, ExtractError, Layout

MANIFEST = "extracts.json"


class Extracts:
    """Loads each extract in a folder once, using its declared schema.

    An extract is `NAME.parquet`, `NAME.csv` or a folder `NAME` of CSV files; the `fx_payloads` folder
    contains JSON files. An optional `extracts.json` manifest maps names to other paths. Requested CSV
    columns are parsed and validated once, then checkpointed for all downstream steps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = Folder(spark, folder)
        self._named = (
            json.loads(self.folder.read_text(MANIFEST))
            if self.folder.has(MANIFEST)
            else {}
        )
        self._path = OnceCache(self.find)
        self._table = OnceCache(self._open)
        self._parsed = OnceCache(
            lambda cache_key: materialize(
                self._table(cache_key[0]).select(*cache_key[1:])
            )
        )
        self._whole: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        """Return the extract with all of its declared columns."""
        return self.parse_whole(name)._require(name, list(LAYOUTS[name].types))

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read only the given columns of an extract. Other columns may be missing or malformed."""
        return self._require(name, columns).selectExpr(*columns)

    def parse_whole(self, name: str) -> "Extracts":
        """Mark an extract to be parsed with all of its columns, so that all reads share one checkpoint."""
        self._whole.add(name)
        return self

    def continuing(self, name: str) -> DataFrame:
        """Return an extract whose `row_no` is comparable across runs, as required by incremental loads."""
        if self._is_csv(name):
            raise ExtractError(
                f"{name} must be Parquet with its own {ROW_NO}; CSV records are numbered anew each run"
            )
        return self[name]

    def with_rows(self, overrides: Mapping[str, DataFrame]) -> "Extracts":
        """Return a copy of this source with some Parquet extracts replaced by the given DataFrames."""
        source = copy(self)
        source._table = OnceCache(self._table, overrides)
        return source

    def open(self, *names: str) -> "Extracts":
        """Preload several extracts, listing and inspecting their files concurrently."""
        run_concurrently(self.spark, self._table, names)
        return self

    def first_rows(self, name: str, key: str, *columns: str) -> DataFrame:
        """Return `row_no`, `key` and `columns` of the first row for each non-null `key`."""
        return keep_first(
            self.read(name, ROW_NO, key, *columns).filter(isnotnull(key)), [key], ROW_NO
        )

    def last_rows(self, name: str, key: str, *columns: str) -> DataFrame:
        """Return `row_no`, `key` and `columns` of the last row for each non-null `key`."""
        return keep_last(
            self.read(name, ROW_NO, key, *columns).filter(isnotnull(key)), [key], ROW_NO
        )

    def describe(self, *names: str) -> list[str]:
        """Return a fingerprint for each extract, which changes when the extract is redelivered."""
        return [Folder(self.spark, self._located(name)).describe() for name in names]

    def find(self, name: str) -> str | None:
        """Return the path of an extract, or None if it is not found."""
        if name in self._named:
            return self._named[name]
        entries = (
            entry
            for entry in (f"{name}.parquet", f"{name}.csv", name)
            if self.folder.has(entry)
        )
        return next((f"{self.folder.path}/{entry}" for entry in entries), None)

    def _located(self, name: str) -> str:
        if self._path(name) is None:
            raise ExtractError(f"{self.folder.path} holds no extract {name}")
        return self._path(name)

    def _is_csv(self, name: str) -> bool:
        return not self._located(name).endswith(".parquet") and name != "fx_payloads"

    def _require(self, name: str, columns: Sequence[str]) -> DataFrame:
        df = self._table(name)
        if missing := [column for column in columns if column not in df.columns]:
            raise ExtractError(f"{name} lacks the columns {missing}")
        if not self._is_csv(name):
            return df
        return self._parsed(
            (
                name,
                *(
                    column
                    for column in df.columns
                    if column in columns or name in self._whole
                ),
            )
        )

    def _open(self, name: str) -> DataFrame:
        path = self._located(name)
        if self._is_csv(name):
            return read_csv_extract(self.spark, path, LAYOUTS[name])
        if path.endswith(".parquet"):
            return read_parquet_extract(self.spark, path, LAYOUTS[name])
        return read_rate_responses(self.spark, path)


def build_source(
    spark: SparkSession, paths: Mapping[str, str], fallback_source: str | None = None
) -> str:
    """Create a source folder whose manifest points to `paths`, and to `fallback_source` for all other extracts."""
    if unknown := sorted(set(paths) - set(LAYOUTS)):
        raise ExtractError(
            f"there are no extracts {unknown}; choose from {list(LAYOUTS)}"
        )
    fallback_paths = (
        dict(zip(LAYOUTS, map(Extracts(spark, fallback_source).find, LAYOUTS)))
        if fallback_source
        else {}
    )
    folder = Folder(spark, scratch_folder(spark, "source"))
    folder.publish_text(
        MANIFEST,
        json.dumps(
            fallback_paths
            | {name: Folder(spark, path).path for name, path in paths.items()}
        ),
    )
    return folder.path


def read_parquet_extract(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a Parquet extract, renaming and casting its columns to the declared schema."""
    df = spark.read.parquet(path)
    if layout.ordered and ROW_NO not in df.columns:
        raise ExtractError(f"{layout.name} lacks {ROW_NO}, which orders its rows")
    columns = [name for name in df.columns if name != ROW_NO or not layout.ordered]
    casts = [
        f"CAST(`{columns[index]}` AS {layout.types[name]}) AS {name}"
        for name, index in layout.bind(columns).items()
    ]
    return df.selectExpr(
        *([f"bigint({ROW_NO}) AS {ROW_NO}"] if layout.ordered else []), *casts
    )
