"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnline.model.load import Load
from churnline.operators.keys import latest_per_key
from churnline.storage.folders import IncrementalDataset, StoragePath


class UpsertTable:
    """A merge-on-read table that returns the row with the highest `version` for each key.

    A merge writes only its own batch, so its cost does not grow with the table. After
    `merges_per_generation` merges, the table is compacted into a new generation. Older
    generations are no longer read and may be deleted.
    """

    def __init__(
        self,
        location: StoragePath,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str],
        merges_per_generation: int = 500,
    ):
        self._location = location
        self._schema = schema
        self._keys = keys
        self._version = version
        self._merges_per_generation = merges_per_generation

    def create(self, initial_df: DataFrame | None = None) -> None:
        """Initialize the table, optionally with `initial_df`, unless it is already initialized."""
        generation, dataset = self._current()
        dataset.location.create_folder()
        if initial_df is not None and generation == 0:
            dataset.append(initial_df, Load(id="start"))

    def read(self) -> DataFrame:
        return self.resolve(self.read_versions())

    def read_versions(self) -> DataFrame:
        """Read all row versions, including superseded ones. Filter by key before calling `resolve`."""
        return self._current()[1].read()

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version."""
        return latest_per_key(versions_df, self._keys, self._version)

    def merge(self, df: DataFrame, load: Load) -> None:
        generation, dataset = self._current()
        if dataset.has(load):
            return
        if dataset.count() >= self._merges_per_generation:
            df = self.resolve(dataset.read().unionByName(df))
            dataset = self._loads(generation + 1)
        dataset.append(df, load)

    def _current(self) -> tuple[int, IncrementalDataset]:
        """Return the latest generation with a committed write (0 if none) and its dataset."""
        committed_generations = (
            n for n in self._location.generations() if self._loads(n).count()
        )
        generation = next(committed_generations, 0)
        return generation, self._loads(generation)

    def _loads(self, generation: int) -> IncrementalDataset:
        return IncrementalDataset(self._location.generation(generation), self._schema)
