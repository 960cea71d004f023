"""Shards of near-equal size by k-d tree: documents with like metadata share a shard.

All documents start as one cell.  A cell that is to give n shards is cut along
the metadata dimension in which it is widest, at the weighted median (or, for
odd n, the matching quantile) of its bytes, until every cell is one shard.  The
quantiles of all cells of a level are found together from sums of bytes per
bin, refined until a bin holds next to nothing; the driver sees only these sums.

Metadata values count by their rank among the distinct ones, null before all
others.  Rows that agree in a dimension are ordered by a hash of their id, so a value
that most rows share can be cut as well.

A cut cannot divide a document, so shards of few or very unequal documents would
still differ.  At the end, some documents that are large for a shard therefore move
or change places; in large shards no document is that large, and none moves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.llm.numbering import number_within
from flowstats.llm.tables import written

#: Length that every dimension is scaled to.
STEPS = 1 << 20
#: Up to so many distinct values of a metadata column are sent to all tasks.
BROADCAST_VALUES = 100_000
#: Bins of one pass over a cell.
BINS = 2048
#: A cut may be off by this share of a shard.
TOLERANCE = 0.001
#: Shards may differ from the mean by this share of it.  Only documents above half of that
#: share can move afterwards: at most 200 for each shard, whatever the number of documents.
UNEVEN = 0.01


@dataclass
class Cell:
    shards: int
    size: int
    dimension: int = 0
    cut: float = 0.0
    sides: tuple["Cell", "Cell"] | None = None
    low: float = 0.0  # where the cut is looked for, and the bytes before it
    high: float = float(STEPS)
    before: int = 0


def _ranks(docs: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The column's distinct values (``__value``, null first) with ``__rank`` from 0, and how many there are."""
    values = docs.select(F.col(column).alias("__value")).distinct().repartitionByRange("__value")
    values = written(values.withColumn("__part", F.spark_partition_id()), "values")
    count, before = 0, []
    for part, n in sorted(values.groupBy("__part").count().collect()):
        before.append((part, count))
        count += n
    before = F.broadcast(docs.sparkSession.createDataFrame(before, "__part int, __before long"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy("__value")) - 1
    ranks = (values.withColumn("__place", place).join(before, "__part")
             .select("__value", (F.col("__before") + F.col("__place")).alias("__rank")))
    return F.broadcast(ranks) if count <= BROADCAST_VALUES else ranks, count


def _dimensions(docs: DataFrame, metadata: list[str], tie: Column) -> DataFrame:
    """Add the columns ``__0``, ``__1``, ...: the rank of each metadata column's value, scaled to 0 to STEPS."""
    spread = F.pmod(F.xxhash64(tie), F.lit(1 << 31)) / float(1 << 31)
    for i, column in enumerate(metadata):
        ranks, count = _ranks(docs, column)
        apart = (STEPS - 1) / max(1, count - 1)
        # Rows of one value stay within a step, and never reach the next value.
        docs = (docs.join(ranks, F.col(column).eqNullSafe(F.col("__value")))
                .withColumn(f"__{i}", F.col("__rank") * apart + spread * min(1.0, apart)).drop("__value", "__rank"))
    return written(docs, "places")


def _by_cell(cell: Cell, value) -> Column:
    """``value(cell)`` of the cell that a row lies in."""
    if not cell.sides:
        return value(cell)
    left, right = (_by_cell(side, value) for side in cell.sides)
    return F.when(F.col(f"__{cell.dimension}") < cell.cut, left).otherwise(right)


def _leaves(cell: Cell) -> list[Cell]:
    return [leaf for side in cell.sides for leaf in _leaves(side)] if cell.sides else [cell]


def _split_level(docs: DataFrame, root: Cell, dimensions: int, share: float) -> None:
    """Cut every cell that is to give more than one shard."""
    cells = _leaves(root)
    number = {id(cell): i for i, cell in enumerate(cells)}
    cell_of = _by_cell(root, lambda cell: F.lit(number[id(cell)]))
    columns = [f"__{i}" for i in range(dimensions)]
    widths = docs.groupBy(cell_of.alias("cell")).agg(*[F.max(c) - F.min(c) for c in columns]).collect()
    for i, *width in widths:
        cells[i].dimension = max(range(dimensions), key=width.__getitem__)
    open_cells = [cell for cell in cells if cell.shards > 1]
    while open_cells:
        wanted = {id(cell) for cell in open_cells}
        place = _by_cell(root, lambda cell: F.floor(
            (F.col(f"__{cell.dimension}") - cell.low) / ((cell.high - cell.low) / BINS)) if id(cell) in wanted else F.lit(-1))
        sums: dict[int, list[tuple[int, int, int]]] = {}
        for i, bin_, size, rows in (docs.groupBy(cell_of.alias("cell"), place.alias("bin")).agg(F.sum("size"), F.count("*"))
                                    .where(F.col("bin").between(0, BINS - 1)).collect()):
            sums.setdefault(i, []).append((bin_, size, rows))
        going = []
        for cell in open_cells:
            target = cell.size * (cell.shards // 2) / cell.shards
            width = (cell.high - cell.low) / BINS
            for last, size, rows in sorted(sums.get(number[id(cell)], [])):
                held = size if rows > 1 else 0
                if cell.before + size >= target:
                    break
                cell.before += size
            else:
                size, held, last = 0, 0, BINS
            cell.low, cell.high = cell.low + last * width, cell.low + (last + 1) * width
            if held > share * TOLERANCE and width > 1e-8:
                going.append(cell)
            elif cell.before + size - target < target - cell.before:  # what straddles the cut goes to the nearer side
                cell.low, cell.before = cell.high, cell.before + size
        open_cells = going
    for cell in cells:
        if cell.shards > 1:
            cell.cut = cell.low
            left = cell.shards // 2
            cell.sides = (Cell(left, cell.before), Cell(cell.shards - left, cell.size - cell.before))


def even_out(loads: np.ndarray, sizes: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """New shards for documents that can move, so that ``loads``, the bytes per shard, become near equal.

    ``sizes`` and ``shard`` describe these documents.  Time and again, the shard
    farthest from the mean hands over or swaps the documents that even out most,
    until every shard is near the mean or no such step helps it.
    """
    loads, shard = loads.astype(np.int64), shard.copy()
    mean, stuck = loads.mean(), np.zeros(len(loads), bool)
    # Besides the documents, each shard has an empty place: swapping with it is a move.
    sizes, places = np.append(sizes, np.zeros(len(loads), np.int64)), np.append(shard, np.arange(len(loads)))
    while True:
        off = np.where(stuck, 0, np.abs(loads - mean))
        worst = int(off.argmax())
        if off[worst] <= UNEVEN * mean:
            return places[:len(shard)]
        own, others = np.flatnonzero(places == worst), np.flatnonzero(places != worst)
        given = sizes[own][:, None] - sizes[others]
        # By how much half of the squared differences from the mean would grow.
        growth = given * (given - (loads[worst] - loads[places[others]]))
        a, b = np.unravel_index(growth.argmin(), growth.shape) if growth.size else (0, 0)
        if not growth.size or growth[a, b] >= 0:
            stuck[worst] = True
            continue
        mine, theirs = own[a], others[b]
        partner = places[theirs]
        loads[worst] -= given[a, b]
        loads[partner] += given[a, b]
        for place, new in ((mine, partner), (theirs, worst)):
            if place < len(shard):
                places[place] = new
        stuck[:] = False


def _evened(placed: DataFrame, shards: int, share: float) -> DataFrame:
    """Move documents that are large for a shard until the shards are near equal."""
    loads = np.zeros(shards, np.int64)
    for shard, size in placed.groupBy("shard").agg(F.sum("size")).collect():
        loads[shard] = size
    if np.abs(loads - share).max() <= UNEVEN * share:
        return placed
    large = placed.where(F.col("size") > UNEVEN / 2 * share).select("__row", "size", "shard").orderBy("__row").collect()
    old = np.array([row.shard for row in large], np.int64)
    new = even_out(loads, np.array([row.size for row in large], np.int64), old)
    moves = [(large[i]["__row"], int(new[i])) for i in np.flatnonzero(new != old)]
    moves = placed.sparkSession.createDataFrame(moves, "__row long, __to int")
    return (placed.join(F.broadcast(moves), "__row", "left")
            .withColumn("shard", F.coalesce("__to", "shard")).drop("__to"))


def assign_shards(docs: DataFrame, metadata: list[str], shards: int | None = None, target_bytes: int | None = None,
                  overhead: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every document into a shard of near-equal bytes.

    Give the number of ``shards``, or ``target_bytes`` for each.  A document's
    ``size`` is its text's UTF-8 bytes (null: none) plus ``overhead``.  Returns
    the id, the ``metadata`` columns, ``size``, ``text_crc32`` (null: as an
    empty text), ``shard`` from 0 and ``slot``, gapless from 0 within a shard.
    Shards differ from their mean by about 1%, or by what single documents larger
    than that leave.  Copies are not kept together: a large group of them fills several
    shards.  Repeated rows are placed like any others; an empty table stays
    empty.  A metadata column named like one of the result's own counts for
    the placement but is not returned.
    """
    text = F.col(text_column).cast("string")
    names = [f"__meta{i}" for i in range(len(metadata))]
    facts = docs.select(F.monotonically_increasing_id().alias("__row"), F.col(id_column).alias("__id"),
                        *[F.col(column).alias(name) for column, name in zip(metadata, names)],
                        (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
                        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    facts = written(facts, "sizes")
    rows, total = facts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    count = shards or max(1, -(-total // target_bytes))
    placed = _dimensions(facts, names, F.struct("__id", "text_crc32"))
    root = Cell(count, total)
    while any(cell.shards > 1 for cell in _leaves(root)):
        _split_level(placed, root, len(metadata), total / count)
    number = {id(cell): i for i, cell in enumerate(_leaves(root))}
    placed = placed.withColumn("shard", _by_cell(root, lambda cell: F.lit(number[id(cell)])))
    numbered = number_within(_evened(placed, count, total / count), "shard", ["__id", "text_crc32"], "slot", rows)
    own = {id_column, "size", "text_crc32", "shard", "slot"}
    kept = {column: name for column, name in zip(metadata, names) if column not in own}
    return numbered.select(F.col("__id").alias(id_column), *[F.col(name).alias(column) for column, name in kept.items()],
                           "size", "text_crc32", "shard", "slot")
