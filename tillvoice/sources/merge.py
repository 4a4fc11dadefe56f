"""Merge a batch into a lake table by key, writing only the changed rows (merge-on-read).

New and updated rows are appended, and the rows they replace are marked as superseded, which readers filter out
with an anti-join. Once superseded rows are a large fraction of the table, it is rewritten. This keeps amortised
write amplification to a few rows per merged row, regardless of how the keys are distributed across files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillvoice.operators.frames import (
    null_safe_join,
    hash_keys,
    create_empty_df,
    split_by_key_hashes,
    union_by_name,
)
from tillvoice.sources.lake import WRITE_ID_COLUMN, CommitMetadata, Table, TableVersion
from tillvoice.sources.scratch import materialised

# A table is rewritten when its superseded rows exceed both this count and this fraction of all stored rows.
FOLD_ROWS = 100_000
COMPACTION_THRESHOLD = 0.2
MAX_SUPERSEDED_FOLDERS = 50
# Maximum batch size to broadcast. Spark estimates from compressed file sizes and would collect millions of keys.
BROADCAST_ROWS = 25_000
_ROW_LOCATION_COLUMN = "place"


@contextmanager
def merging(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    concerned: Callable[[DataFrame], DataFrame] | None = None,
    match_by: Sequence[str] | None = None,
) -> Iterator[MergeOperation]:
    """Start a merge by finding the target rows that match the batch on ``keys`` (null-safe), or via ``concerned`` if given.

    The table has one row per key; ``match_by`` matches on a subset of the keys instead. The batch should be
    materialised. A small batch is broadcast to avoid shuffling the table. A large batch is joined on key hashes
    first, so only candidate matches are shuffled as full rows.
    """
    version, match_by, places = table.current(), match_by or keys, None
    is_large_batch = (
        bool(version.paths) and not concerned and batch.count() > BROADCAST_ROWS
    )
    with ExitStack() as stack:
        if is_large_batch:
            common_hashes_df = stack.enter_context(
                materialised(
                    _find_common_key_hashes(version, batch, keys, match_by),
                    "shared-keys",
                )
            )
            places = (
                common_hashes_df.select(_ROW_LOCATION_COLUMN)
                if _ROW_LOCATION_COLUMN in common_hashes_df.columns
                else None
            )

        def filter_matching_rows(rows: DataFrame) -> DataFrame:
            batch_keys_df = batch.select(*match_by)
            if is_large_batch:
                rows, batch_keys_df = (
                    split_by_key_hashes(df, common_hashes_df, match_by)[0].hint("merge")
                    for df in (rows, batch_keys_df)
                )
                batch_keys_df = (
                    batch_keys_df
                    if set(match_by) == set(keys)
                    else batch_keys_df.distinct()
                )
            return null_safe_join(rows, batch_keys_df, match_by, "semi")

        matched_df = stack.enter_context(
            _materialise_matched_rows(
                version, concerned or filter_matching_rows, places
            )
        )
        if matched_df is None:
            yield MergeOperation(
                version,
                keys,
                create_empty_df(
                    table.spark, version.schema if version.number else batch.schema
                ),
            )
        else:
            yield MergeOperation(version, keys, matched_df, is_large_batch)


def _place(table: Table) -> Column:
    """Hash a row's write ID and partition values into a location hash. Filtering on it enables partition pruning."""
    return F.hash(WRITE_ID_COLUMN, *table.partition_by)


def _find_common_key_hashes(
    version: TableVersion,
    batch: DataFrame,
    keys: Sequence[str],
    match_by: Sequence[str],
) -> DataFrame:
    """Return the key hashes in both the table and the batch. A full key identifies one row, so its location is included."""
    batch_hashes_df = hash_keys(batch, match_by)
    if set(match_by) != set(keys):
        return (
            hash_keys(version.read(), match_by)
            .distinct()
            .join(batch_hashes_df.distinct().hint("merge"), "key_hash")
        )
    hash_columns = F.xxhash64(*match_by).alias("key_hash"), _place(version.table).alias(
        _ROW_LOCATION_COLUMN
    )
    return (
        version.read_with_origin()
        .select(*hash_columns)
        .join(batch_hashes_df.hint("merge"), "key_hash", "semi")
    )


@contextmanager
def _materialise_matched_rows(
    version: TableVersion,
    concerned: Callable[[DataFrame], DataFrame],
    places: DataFrame | None = None,
) -> Iterator[DataFrame | None]:
    """Yield the rows selected by ``concerned`` as a scratch table, or None if there are none.

    Full rows are read only from locations that contain a match. Unless ``places`` provides those location hashes,
    or the table has a single location, they are found by scanning only the columns needed for matching.
    """
    if not version.paths:
        yield None
        return
    rows = version.read_with_origin()
    location_hash = _place(version.table)
    has_single_location = len(version.paths) == 1 and not version.table.partition_by
    if not has_single_location:
        places = concerned(rows).select(location_hash) if places is None else places
        matched_locations = [
            hash_value for (hash_value,) in places.distinct().collect()
        ]
        if not matched_locations:
            yield None
            return
        rows = rows.filter(location_hash.isin(matched_locations))
    with materialised(concerned(rows), "matched-rows") as matched_df:
        yield None if has_single_location and matched_df.isEmpty() else matched_df


@dataclass(frozen=True)
class MergeOperation:
    """An in-progress merge, completed by a single call to ``upsert`` or ``replace_with``."""

    version: TableVersion
    keys: Sequence[str]
    _stored: DataFrame
    _is_large: bool = False

    @property
    def has_matches(self) -> bool:
        return WRITE_ID_COLUMN in self._stored.columns

    @property
    def matched(self) -> DataFrame:
        return self._stored.drop(WRITE_ID_COLUMN)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split materialised ``rows`` into candidates to compare with the matched rows, and rows known to share no key.

        For a large batch, the candidates carry a sort-merge join hint so that neither side is broadcast.
        """
        if not self._is_large:
            return rows, rows.filter(F.lit(False))
        candidates_df, new_df = split_by_key_hashes(
            rows, hash_keys(self._stored, self.keys), self.keys
        )
        return candidates_df.hint("merge"), new_df

    @contextmanager
    def followed_by(
        self, table: Table, keys: Sequence[str], match_by: Sequence[str]
    ) -> Iterator[MergeOperation]:
        """Start a merge into a table derived from this one, which can only match on keys that this merge matched."""

        def filter_matching_rows(rows: DataFrame) -> DataFrame:
            if self._is_large:
                rows = split_by_key_hashes(
                    rows, hash_keys(self._stored, match_by), match_by
                )[0].hint("merge")
            return null_safe_join(
                rows, self._stored.select(*match_by), match_by, "semi"
            )

        version = table.current()
        with _materialise_matched_rows(version, filter_matching_rows) as matched_df:
            if matched_df is None:
                yield MergeOperation(
                    version, keys, create_empty_df(table.spark, version.schema)
                )
            else:
                yield MergeOperation(version, keys, matched_df, self._is_large)

    def upsert(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> TableVersion:
        """Upsert ``rows`` by key and commit. Matched rows whose keys are not in ``rows`` are kept."""
        staged = self.version.amend(rows, notes=notes)
        added_keys_df, _ = self.split(staged.read_added().select(*self.keys))
        return self._commit(
            staged, null_safe_join(self._stored, added_keys_df, self.keys, "semi")
        )

    def replace_with(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        unmatched: DataFrame | None = None,
    ) -> TableVersion:
        """Replace all matched rows with ``rows`` and commit. Unchanged rows are not rewritten.

        Rows in ``unmatched`` are known to have no match and are inserted without comparison.
        """
        unmatched = rows.filter(F.lit(False)) if unmatched is None else unmatched
        if not self.has_matches:
            return self._commit(
                self.version.amend(rows.unionByName(unmatched), notes=notes),
                self._stored,
            )
        with materialised(rows, "merged-rows") as rows:
            candidates_df, new_df = self.split(rows)
            changed_df = null_safe_join(
                candidates_df, self.matched, rows.columns, "anti"
            )
            staged = self.version.amend(
                union_by_name([changed_df, new_df, unmatched]), notes=notes
            )
            return self._commit(
                staged,
                null_safe_join(self._stored, candidates_df, rows.columns, "anti"),
            )

    def _commit(self, staged: TableVersion, replaced_df: DataFrame) -> TableVersion:
        if self.version.number and staged.read_added().isEmpty():
            staged = staged.only(self.version.paths)
        # Write the superseded rows before checking whether there are any, to avoid running their join twice.
        staged_with_deletes = (
            staged.supersede(replaced_df, self.keys) if self.has_matches else None
        )
        if (
            not staged_with_deletes
            or staged_with_deletes.changes_since(staged).removed.isEmpty()
        ):
            is_unchanged = (
                replace(staged, number=self.version.number, schema=self.version.schema)
                == self.version
            )
            return self.version if is_unchanged else staged.commit()

        merged = staged_with_deletes.commit()
        table = self.version.table
        superseded_count = merged.read_superseded().count()
        if (
            superseded_count > FOLD_ROWS
            and superseded_count
            > COMPACTION_THRESHOLD * replace(merged, superseded=()).read().count()
        ):
            return table.overwrite(merged.read(), merged.notes)
        return (
            table.compact()
            if len(merged.superseded) > MAX_SUPERSEDED_FOLDERS
            else merged
        )
