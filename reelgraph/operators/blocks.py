"""User and item vectors, packed into the blocks of a grid.

A block is the sum of one or more *terms*, each stored as a row of packed ids and values. Adding two
sets of vectors is therefore a union, and the task that reads a block sums its terms. A term's
``role`` lets several sets, such as weights and their gradient, share one table or shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelgraph.functions.matrices import Vectors, arrow_to_matrix, matrix_to_arrow
from reelgraph.operators.grid import Grid, group_round_robin, merge_levels
from reelgraph.operators.nodes import (
    EMBEDDING,
    ITEM,
    NODE_KEY,
    USER,
    count_nodes_by_kind,
)
from reelgraph.scratch import materialize

TERM_SCHEMA = pa.schema(
    {
        "role": pa.string(),
        "block": pa.int32(),
        "origin": pa.int32(),
        "scale": pa.float64(),
        "ids": pa.binary(),
        "values": pa.binary(),
    }
)

# Parquet options for packed rows: one row group per large row, so that predicate pushdown skips whole rows.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": "65536",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# Up to this many total copies, a block's terms are replicated to its tiles without pre-aggregation, saving a stage.
MAX_UNAGGREGATED_COPIES = 16

# Maximum terms per block and role to collect to the driver; above this, they are summed on the executors first.
MAX_COLLECTED_TERMS = 8

# Vectors by role, for one block and for several blocks. Missing keys default to empty.
VectorsByRole = dict[str, Vectors]
BlockSums = dict[int, VectorsByRole]


@dataclass(frozen=True)
class _Summand:
    """A table of terms, with an upper bound on the terms per block and role for each node kind it contains.

    ``role`` and ``scale`` are applied lazily, when the terms are read, to keep query plans small.
    """

    table: DataFrame
    most_terms: dict[str, int]
    role: str | None = None
    scale: float = 1.0

    def of_kind(self, kind: str, grid: Grid) -> _Summand:
        table = (
            self.table.where(grid.is_kind_sql(kind))
            if len(self.most_terms) > 1
            else self.table
        )
        return replace(self, table=table, most_terms={kind: self.most_terms[kind]})

    def terms(self) -> DataFrame:
        if self.role is None and self.scale == 1:
            return self.table
        role_sql = "role" if self.role is None else f"'{self.role}' AS role"
        return self.table.selectExpr(
            role_sql,
            "block",
            "origin",
            f"scale * {self.scale!r}D AS scale",
            "ids",
            "values",
        )


@dataclass(frozen=True)
class VectorBlocks:
    """Block-partitioned user and/or item vectors, represented as a sum of term tables."""

    grid: Grid
    summands: tuple[_Summand, ...]

    @classmethod
    def of_terms(cls, grid: Grid, terms: DataFrame, **most_terms: int) -> VectorBlocks:
        """Wrap a table of terms. Pass the maximum terms per block and role as ``user=``, ``item=`` or both."""
        return cls(grid, (_Summand(terms, most_terms),))

    @classmethod
    def pack(cls, vectors: DataFrame, grid: Grid | None = None) -> VectorBlocks:
        """Pack rows keyed by ``kind`` and ``id``; every other column holds the vectors of one role."""
        grid = grid or Grid.sized_for(
            vectors.sparkSession, *count_nodes_by_kind(vectors)
        )
        roles = [name for name in vectors.columns if name not in NODE_KEY]

        def pack_block(rows: pa.Table) -> pa.Table:
            block = rows["block"][0].as_py()
            ids = rows["id"].to_numpy()
            order = np.argsort(ids)
            vectors_by_role = {
                role: Vectors(ids[order], arrow_to_matrix(rows[role])[order])
                for role in roles
            }
            return build_term_table(
                term(block, role_vectors, role=role)
                for role, role_vectors in vectors_by_role.items()
            )

        def pack_kinds(*kinds: str) -> VectorBlocks:
            block_sql = f"if(kind = '{USER}', {grid.block_sql(USER, 'id')}, {grid.block_sql(ITEM, 'id')}) AS block"
            rows = vectors.where(F.col("kind").isin(*kinds)).selectExpr(
                block_sql, "bigint(id) AS id", *roles
            )
            by_block = group_round_robin(rows, "block", sum(map(grid.blocks, kinds)))
            terms = by_block.applyInArrow(pack_block, from_arrow_schema(TERM_SCHEMA))
            return cls.of_terms(grid, terms, **dict.fromkeys(kinds, 1))

        # On a wide grid, users and items are replicated to tiles separately, so pack them separately.
        return (
            pack_kinds(USER, ITEM)
            if grid.is_narrow
            else pack_kinds(USER) + pack_kinds(ITEM)
        )

    def __add__(self, other: VectorBlocks) -> VectorBlocks:
        return self._with(self.summands + other.summands)

    def scaled(self, factor: float) -> VectorBlocks:
        return self._with(
            replace(summand, scale=summand.scale * factor) for summand in self.summands
        )

    def as_role(self, role: str) -> VectorBlocks:
        return self._with(replace(summand, role=role) for summand in self.summands)

    def of_role(self, *roles: str) -> VectorBlocks:
        predicate = " OR ".join(f"role = '{role}'" for role in roles)
        return self._with(
            _Summand(summand.terms().where(predicate), summand.most_terms)
            for summand in self.summands
        )

    def of_kind(self, kind: str) -> VectorBlocks:
        return self._with(
            summand.of_kind(kind, self.grid)
            for summand in self.summands
            if kind in summand.most_terms
        )

    def saved(self) -> VectorBlocks:
        """Materialize the vectors and return blocks that read the stored result."""
        compacted = self._compacted()
        return VectorBlocks.of_terms(
            self.grid,
            materialize(compacted._terms(), **PACKED_WRITE_OPTIONS),
            **compacted._most_terms(),
        )

    def item_roles(self) -> VectorsByRole:
        """Collect the item vectors to the driver, by role. The catalogue must fit one block, which bounds their size."""
        if not self.grid.keeps_users_whole:
            raise ValueError("a catalogue of several blocks is too large to fetch")
        items = self.of_kind(ITEM)
        if not (max_terms := items._most_terms()[ITEM]):
            return terms_to_roles([])
        terms = (
            items._terms()
            if max_terms <= MAX_COLLECTED_TERMS
            else tree_sum(items._terms(), max_terms)
        )
        return terms_to_roles(terms.toArrow().to_pylist())

    @classmethod
    def of_items(cls, spark: SparkSession, grid: Grid, items: Vectors) -> VectorBlocks:
        """Create the single item block by broadcasting ``items`` from the driver."""
        broadcast_terms = spark.sparkContext.broadcast([term(grid.user_blocks, items)])
        single_row_df = spark.range(1, numPartitions=1)
        schema = from_arrow_schema(TERM_SCHEMA)

        def emit_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                yield from build_term_table(broadcast_terms.value).to_batches()

        return cls.of_terms(grid, single_row_df.mapInArrow(emit_terms, schema), item=1)

    def to_tiles(self) -> DataFrame:
        """Replicate each term to every tile that uses its block, adding a ``tile`` column."""
        compacted = self._compacted()
        if self.grid.is_narrow:
            return self.grid.to_tiles(compacted._terms())
        replicated_dfs = (
            self.grid.to_tiles(compacted.of_kind(kind)._terms(), kind)
            for kind in compacted._most_terms()
        )
        return reduce(DataFrame.union, replicated_dfs)

    def to_first_tiles(self) -> DataFrame:
        """Assign each term to only the first tile that uses its block, adding a ``tile`` column."""
        return (
            self._compacted()
            ._terms()
            .selectExpr("*", f"{self.grid.first_tile_sql()} AS tile")
        )

    def per_block(
        self, func: Callable[[int, VectorsByRole], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Call ``func(block, vectors_by_role)`` in one task per block."""

        def process_block(terms: pa.Table) -> pa.Table:
            ((block, vectors_by_role),) = sum_terms(terms.to_pylist()).items()
            return func(block, vectors_by_role)

        by_block = group_round_robin(
            self._compacted()._terms(),
            "block",
            sum(map(self.grid.blocks, self._most_terms())),
        )
        return by_block.applyInArrow(process_block, from_arrow_schema(schema))

    def mapped(
        self, transform: Callable[[VectorsByRole], VectorsByRole]
    ) -> VectorBlocks:
        """Lazily apply ``transform`` to each block's vectors."""
        terms = self.per_block(
            lambda block, vectors_by_role: build_term_table(
                roles_to_terms(transform(vectors_by_role), block)
            ),
            TERM_SCHEMA,
        )
        return _MappedBlocks(
            self.grid,
            (_Summand(terms, dict.fromkeys(self._most_terms(), 1)),),
            self,
            transform,
        )

    def unpack(self, *roles: str) -> DataFrame:
        """Return rows ``(kind, id, *roles)`` for the nodes of the first role, which defaults to 'embedding'."""
        grid, roles = self.grid, roles or (EMBEDDING,)
        schema = pa.schema(
            {"kind": pa.string(), "id": pa.int64()}
            | dict.fromkeys(roles, pa.list_(pa.float64()))
        )

        def unpack_block(block: int, vectors_by_role: VectorsByRole) -> pa.Table:
            nodes = vectors_by_role[roles[0]]
            columns = (
                matrix_to_arrow(vectors_by_role[role].aligned_with(nodes))
                for role in roles
            )
            return pa.table(
                [pa.repeat(grid.kind_of(block), len(nodes.ids)), nodes.ids, *columns],
                schema=schema,
            )

        return self.per_block(unpack_block, schema)

    def _with(self, summands: Iterable[_Summand]) -> VectorBlocks:
        return VectorBlocks(self.grid, tuple(summands))

    def _terms(self) -> DataFrame:
        return reduce(DataFrame.union, (summand.terms() for summand in self.summands))

    def _most_terms(self) -> Counter[str]:
        return sum(
            (Counter(summand.most_terms) for summand in self.summands), Counter()
        )

    def _compacted(self) -> VectorBlocks:
        """Pre-aggregate the node kinds that have too many terms in each summand, leaving the rest unshuffled."""
        summands = []
        for summand in self.summands:
            kinds_to_sum = [
                kind
                for kind, max_terms in summand.most_terms.items()
                if _needs_preaggregation(self.grid, kind, max_terms)
            ]
            if not kinds_to_sum:
                summands.append(summand)
                continue
            for kind, max_terms in summand.most_terms.items():
                subset = summand.of_kind(kind, self.grid)
                summands.append(
                    _Summand(tree_sum(subset.terms(), max_terms), {kind: 1})
                    if kind in kinds_to_sum
                    else subset
                )
        return self._with(summands)


@dataclass(frozen=True)
class _MappedBlocks(VectorBlocks):
    """The result of applying ``change`` to ``source``. Later per-block operations run in the same task to avoid a shuffle."""

    source: VectorBlocks
    change: Callable[[VectorsByRole], VectorsByRole]

    def per_block(
        self, func: Callable[[int, VectorsByRole], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        transform = self.change

        def transform_and_apply(block: int, vectors_by_role: VectorsByRole) -> pa.Table:
            return func(block, defaultdict(Vectors.empty, transform(vectors_by_role)))

        return self.source.per_block(transform_and_apply, schema)


def _needs_preaggregation(grid: Grid, kind: str, num_terms: int) -> bool:
    """Return whether a block has too many terms to replicate to its tiles without summing them first."""
    has_large_blocks = not grid.keeps_users_whole
    return num_terms > 1 and (
        has_large_blocks
        or num_terms * grid.tiles_per_block(kind) > MAX_UNAGGREGATED_COPIES
    )


def tree_sum(terms: DataFrame, most_terms: int) -> DataFrame:
    """Tree-aggregate the terms of each block into one per role. ``most_terms`` determines the tree depth."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum_terms(iter_packed_rows(batches))
        block, origin = (part.as_py() for part in key)
        yield from build_term_table(
            term(block, vectors, origin, role) for role, vectors in sums[block].items()
        ).to_batches()

    for num_groups in merge_levels(most_terms):
        bucketed = terms.withColumn(
            "origin", F.expr(f"int(pmod(xxhash64(origin), {num_groups}))")
        )
        terms = bucketed.groupBy("block", "origin").applyInArrow(
            sum_group, from_arrow_schema(TERM_SCHEMA)
        )
    return terms


def iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield packed rows as dicts, copying only one row out of its batch at a time."""
    for batch in batches:
        for offset in range(len(batch)):
            yield from batch.slice(offset, 1).to_pylist()


def term(block: int, vectors: Vectors, origin: int = 0, role: str = EMBEDDING) -> dict:
    """Serialize vectors as one term. ``origin`` distinguishes the tasks that contribute to a block."""
    ids = vectors.ids.tobytes()
    values = vectors.values.tobytes()
    return {
        "role": role,
        "block": block,
        "origin": origin,
        "scale": 1.0,
        "ids": ids,
        "values": values,
    }


def build_term_table(terms: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the non-empty terms."""
    return pa.Table.from_pylist([row for row in terms if row["ids"]], TERM_SCHEMA)


def sum_terms(terms: Iterable[dict]) -> BlockSums:
    """Deserialize a task's terms and sum them by block and role."""
    sums = defaultdict(lambda: defaultdict(Vectors.empty))
    for row in terms:
        ids = np.frombuffer(row["ids"], np.int64)
        vectors_by_role = sums[row["block"]]
        vectors = Vectors(ids, np.frombuffer(row["values"]).reshape(len(ids), -1))
        vectors_by_role[row["role"]] = vectors_by_role[row["role"]].plus(
            vectors.times(row["scale"])
        )
    return sums


def roles_to_terms(
    vectors_by_role: VectorsByRole, block: int = 0, origin: int = 0
) -> list[dict]:
    """Serialize a block as one term per non-empty role."""
    return [
        term(block, vectors, origin, role)
        for role, vectors in vectors_by_role.items()
        if not vectors.is_empty
    ]


def terms_to_roles(terms: list[dict]) -> VectorsByRole:
    """Sum terms by role. All terms must belong to the same block."""
    return sum_terms(terms)[terms[0]["block"] if terms else 0]
