"""Pack documents into as few training sequences as possible, by bin completion.

Only lengths matter for packing, and there are at most ``capacity`` different
ones.  The cluster cuts documents into pieces and counts pieces per length; the
driver decides from these counts which lengths share a sequence and how many
such sequences there are; the cluster then deals pieces into them.  The work on
the driver does not grow with the number of documents.

The plan comes from a branch-and-bound search.  It completes the sequence that
holds the longest remaining piece with every undominated filling: one is dominated
if a single longer piece could replace some of its pieces.  A few that waste little are tried first, then
all, and a branch ends once its waste exceeds what the best plan so far allows.  The first such plan is best-fit decreasing.  The
search is exact unless it reaches its limit of steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowstats.llm.numbering import number_within
from flowstats.llm.tables import written
from flowstats.llm.tokens import encoder, share_tokenizer

#: Steps, whole or partial fillings each, after which the search settles for the best plan found.
SEARCH_STEPS = 100_000
#: So many likely fillings of a sequence are tried first; then all, so many at a time.
LIKELY, FILLINGS = 4, 64

#: A kind of sequence: the lengths it holds, longest first, and the number of such sequences.
Pattern = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those over ``capacity`` tokens into pieces.

    Every text gets ``end_id`` at its end; a null text is empty.  Cuts leave
    full pieces behind a first one that may be shorter.  Returns, per piece,
    the document's id (as it is, null or repeated), ``piece`` from 0, ``start``
    (tokens of the document before it), ``length`` and ``ids_crc32`` of its
    ids as little-endian unsigned 32-bit integers.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenise = encoder(shared)
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, ids, offsets in tokenise.encode(batch.column(1)):
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    text = np.append(ids[a:b], np.uint32(end_id))
                    first = len(text) % capacity or capacity
                    bounds = [0, *range(first, len(text) + 1, capacity)]
                    for i, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])):
                        rows.append(row + k)
                        piece.append(i)
                        start.append(x)
                        length.append(y - x)
                        crc.append(zlib.crc32(text[x:y]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=[id_column, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(id_column, F.col(text_column).cast("string"))
            .mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"))


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over counts per length: each piece goes to the fullest sequence with room for it."""
    groups: dict[int, list[list]] = {capacity: []}  # by room left: [lengths, sequences]
    done: list[Pattern] = []
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in groups if r >= length):
            if not left:
                break
            keep = []
            for held, copies in groups.pop(room):
                for fit in (room // length, left % (room // length)) if left else ():
                    use = min(copies, left // fit) if fit else 0
                    if use:
                        groups.setdefault(room - fit * length, []).append([held + (length,) * fit, use])
                        copies, left = copies - use, left - use * fit
                if copies:
                    keep.append([held, copies])
            if keep:
                groups.setdefault(room, []).extend(keep)
        fit = capacity // length
        for size, new in ((fit, left // fit), (left % fit, 1)):
            if size and new:
                groups.setdefault(capacity - size * length, []).append([(length,) * size, new])
    for held in groups.values():
        done += [(tuple(lengths), copies) for lengths, copies in held]
    return done


def likely_fillings(room: int, counts: np.ndarray) -> list[tuple[int, ...]]:
    """A few ways to fill ``room`` well, least waste first: one or two chosen pieces, and what then fits best."""
    usable = counts[:room + 1] > 0
    fitting = np.maximum.accumulate(np.where(usable, np.arange(room + 1), 0))
    single = int(fitting[room])
    if single in (0, room):
        return [(single,) if single else ()]
    longer = np.flatnonzero(usable)
    partner = fitting[room - longer]
    twice = (partner == longer) & (counts[longer] < 2)
    partner[twice] = fitting[np.maximum(longer[twice] - 1, 0)]
    total = longer + np.minimum(partner, longer)
    total[partner > longer] = 0  # the same pair is met from its longer piece
    order = np.argsort(-total, kind="stable")[:LIKELY]
    found = [(single,)] + [(int(longer[i]), int(partner[i])) for i in order if total[i] > single]
    out = []
    for pieces in found:
        held, rest = list(pieces), room - sum(pieces)
        while rest and (more := int(fitting[rest])):  # room that a further piece fits is never left
            if counts[more] <= held.count(more):
                smaller = np.flatnonzero(usable[:more])
                more = int(smaller[-1]) if len(smaller) else 0
                if not more or counts[more] <= held.count(more):
                    break
            held.append(more)
            rest -= more
        out.append(tuple(held))
    return sorted(set(out), key=lambda f: (-sum(f), len(f)))[:LIKELY]


def _dominated(pieces: tuple[int, ...], waste: int, spare: int) -> bool:
    """Whether one of the ``spare`` lengths (a bit each) could take the place of some of ``pieces``, and fill as much or more."""
    some, several = 1, 0  # bit n: some (or at least two) of the pieces are n long together
    for piece in pieces:
        several |= (several | some & ~1) << piece
        some |= some << piece
    if spare & several:
        return True
    reach, width = (some & ~1) << 1, 1  # longer than some pieces, by 1 to ``width``
    while width < waste:
        more = min(width, waste - width)
        reach |= reach << more
        width += more
    return bool(waste and spare & reach)


def fillings(room: int, counts: np.ndarray, steps: Iterator[int]) -> Iterator[tuple[int, ...]]:
    """All undominated ways to fill ``room`` from the pieces left, those with the longest pieces first.

    Every step takes an item of ``steps``; without any left, no more fillings are found.
    """
    kinds = [int(length) for length in np.flatnonzero(counts[:room + 1])[::-1]]
    available = sum(1 << length for length in kinds)
    # A part of a filling: its pieces, the room left, and the next length to decide on.
    stack: list[tuple[tuple[int, ...], int, int]] = [((), room, 0)]
    while stack and next(steps, None) is not None:
        held, left, at = stack.pop()
        while at < len(kinds) and kinds[at] > left:
            at += 1
        if at < len(kinds):
            length = kinds[at]
            most = min(left // length, int(counts[length]))
            stack += [(held + (length,) * n, left - n * length, at + 1) for n in range(most + 1)]
            continue
        used_up = sum(1 << length for length in set(held) if held.count(length) == counts[length])
        spare = available & ~used_up
        if not spare & ((2 << left) - 1) and not _dominated(held, left, spare):
            yield held


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """A lower bound of the number of sequences.

    Pieces over half of the capacity need one each.  For every ``least`` length,
    the pieces of ``least`` to half of the capacity must fit into what those
    with room for ``least`` leave, or need more sequences.
    """
    half, lengths = capacity // 2, np.arange(capacity + 1)
    tokens = counts * lengths
    least = np.arange(half + 1)
    small = tokens[:half + 1].sum() - np.cumsum(tokens[:half + 1]) + tokens[:half + 1]  # from ``least`` to half
    room = np.cumsum((counts * (capacity - lengths))[half + 1:][::-1])[::-1]  # of those from a length on
    total_room = room[0] if len(room) else 0
    over = np.append(room, 0)[np.maximum(capacity - least + 1 - (half + 1), 0)]  # of those without room for ``least``
    more = -(-(small - (total_room - over)) // capacity)
    return int(counts[half + 1:].sum() + max(0, more.max()))


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Which lengths to put together: patterns that hold every counted piece once."""
    best = best_fit(counts, capacity)
    fewest = sum(copies for _, copies in best)
    total = int(counts @ np.arange(capacity + 1))
    bound = fewest_possible(counts, capacity)
    steps = iter(range(SEARCH_STEPS))

    def branch(left: np.ndarray, held: list[Pattern], used: int, waste: int) -> tuple:
        """A branch: the pieces left, the patterns so far, their sequences and waste, and how to go on."""
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        likely = [((longest, *filling), 0) for filling in likely_fillings(capacity - longest, others)[::-1]]
        return left, held, used, waste, longest, fillings(capacity - longest, others, steps), likely

    stack = [branch(counts, [], 0, 0)] if fewest > bound else []
    while stack and fewest > bound and next(steps, None) is not None:
        left, held, used, waste, longest, more, ready = stack[-1]
        if not ready:
            found = sorted(islice(more, FILLINGS), key=lambda f: (sum(f), -len(f)))
            # As many such sequences as there can be (0) are tried first, then one alone.
            ready += [((longest, *filling), copies) for filling in found for copies in (1, 0)]
        if not ready:
            stack.pop()
            continue
        pattern, copies = ready.pop()
        if not copies:
            kinds, need = np.unique(pattern, return_counts=True)
            copies = int((left[kinds] // need).min())
        wasted = waste + copies * (capacity - sum(pattern))
        if wasted > (fewest - 1) * capacity - total:
            continue
        rest = left.copy()
        np.subtract.at(rest, list(pattern), copies)
        plan = [*held, (pattern, copies)]
        if rest.any():
            stack.append(branch(rest, plan, used + copies, wasted))
        elif used + copies < fewest:
            best, fewest = plan, used + copies
    return best


def pack_sequences(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` of 1 to ``capacity``.

    Offsets are gapless from 0 within a sequence.  ``order`` names columns that
    tell pieces apart.  Without pieces, the result is empty.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    slots, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, copies in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, int(taken[length]), int(taken[length]) + copies, sequence, offset))
            taken[length] += copies
            offset += length
        sequence += copies
    places = spark.createDataFrame(slots, "length long, __from long, __to long, __sequence long, offset long")
    numbered = number_within(pieces, "length", order, "__number", int(counts.sum()))
    # The plan has a few slots per length, whatever the number of pieces.
    return (numbered.join(F.broadcast(places), "length")
            .where("__number >= __from and __number < __to")
            .withColumn("sequence_id", F.expr("__sequence + __number - __from"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise, cut and pack all documents: the pieces with their sequence and place in it.

    See :func:`token_pieces` for the cuts and odd rows.  Other columns of
    ``docs`` are not read.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id, id_column, text_column), "pieces")
    return pack_sequences(pieces, capacity, [id_column, "piece", "start", "ids_crc32"])
