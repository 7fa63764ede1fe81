"""The running-balance fold of authorization, split across tasks.

Each decision depends on the balance left by the card's earlier decisions,
so the fold is sequential per card. Rows are range-partitioned on
(card_id, timestamp, transaction_id) and sorted, so a busy card is spread
over several consecutive partitions ("chunks") instead of one task.

A card that spans chunks is stitched exactly:

1. Every chunk reports its first card segment's sum S and maximum prefix
   sum M of the rows that pass the screens, and the exact end balance of its
   last segment when that card starts inside the chunk.
2. Walking a card's chunks in order, a segment entered with balance b ends
   at b + S whenever b + M <= limit, because then no row hits the limit.
   Only a segment where the limit may bind is re-folded exactly from b, in
   one small job per hop for all such cards at once.
3. Every chunk is then folded in parallel from its known start balances.

All arithmetic is on integer cents. The functions here run inside
mapInArrow tasks; they stream Arrow batches and keep O(1) state per card.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from cardflow._shipping import ship_by_value

SUMMARY_SCHEMA = ("chunk int, card_id long, role string, seg_sum long, seg_max long, "
                  "limit_c long, open_c long, end_c long")


def _values(column: pa.Array) -> list:
    """The column as Python values; far faster by way of numpy, which holds no nulls."""
    return column.to_pylist() if column.null_count else column.to_numpy(zero_copy_only=False).tolist()


def _columns(rb: pa.RecordBatch):
    return tuple(_values(rb.column(c)) for c in ("chunk", "card_id", "amount_c", "limit_c", "open_c", "screened"))


def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk: ('first', S, M) of its first segment; ('last', end) of its last one."""
    chunk = None
    first_card = None
    seg_sum = 0
    seg_max = None
    first_limit = None
    first_open = None
    cur = None
    bal = None
    lim_cur = None
    in_first = True
    for rb in batches:
        if rb.num_rows == 0:
            continue
        chunks, cards, amt, lim, opn, scr = _columns(rb)
        for i in range(len(cards)):
            c = cards[i]
            if chunk is None:
                chunk = chunks[i]
                first_card = cur = c
                first_limit = lim[i]
                first_open = opn[i]
            elif c != cur:
                in_first = False
                cur = c
                bal = opn[i]
                lim_cur = lim[i]
            if in_first:
                if not scr[i]:
                    seg_sum += amt[i]
                    seg_max = seg_sum if seg_max is None or seg_sum > seg_max else seg_max
            elif not scr[i] and bal + amt[i] <= lim_cur:
                bal += amt[i]
    if chunk is None:
        return
    rows = {"chunk": [chunk], "card_id": [first_card], "role": ["first"], "seg_sum": [seg_sum],
            "seg_max": [seg_max], "limit_c": [first_limit], "open_c": [first_open], "end_c": [None]}
    if not in_first:
        for k, v in (("chunk", chunk), ("card_id", cur), ("role", "last"), ("seg_sum", None),
                     ("seg_max", None), ("limit_c", lim_cur), ("open_c", None), ("end_c", bal)):
            rows[k].append(v)
    yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
        ("chunk", pa.int32()), ("card_id", pa.int64()), ("role", pa.string()),
        ("seg_sum", pa.int64()), ("seg_max", pa.int64()), ("limit_c", pa.int64()),
        ("open_c", pa.int64()), ("end_c", pa.int64())]))


def first_segment_ends(requests: dict[int, tuple[int, int]]):
    """mapInArrow function: exact end balance of chunk k's first segment from a given start.

    requests maps chunk -> (card_id, start balance in cents).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = card = bal = None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            chunks, cards, amt, lim, opn, scr = _columns(rb)
            if chunk is None:
                req = requests.get(chunks[0])
                if req is None or req[0] != cards[0]:
                    return
                chunk, (card, bal) = chunks[0], req
            ended = False
            for i in range(len(cards)):
                if cards[i] != card:
                    ended = True
                    break
                if not scr[i] and bal + amt[i] <= lim[i]:
                    bal += amt[i]
            if ended:
                break
        if chunk is not None:
            yield pa.RecordBatch.from_pydict(
                {"chunk": [chunk], "card_id": [card], "end_c": [bal]},
                schema=pa.schema([("chunk", pa.int32()), ("card_id", pa.int64()), ("end_c", pa.int64())]))
    return run


def resolve_starts(summaries: list[dict], exact_end) -> dict[tuple[int, int], int]:
    """Start balance of every card segment that continues from an earlier chunk.

    summaries are the rows of summarize_chunks; exact_end(requests) re-folds
    the requested chunks' first segments and returns {chunk: end balance}.
    """
    by_card: dict[int, list[dict]] = {}
    for s in summaries:
        by_card.setdefault(s["card_id"], []).append(s)
    walks = {}
    for card, rows in by_card.items():
        chunks = sorted({r["chunk"] for r in rows})
        if len(chunks) < 2:
            continue
        firsts = {r["chunk"]: r for r in rows if r["role"] == "first"}
        last0 = [r for r in rows if r["role"] == "last" and r["chunk"] == chunks[0]]
        if last0:
            # The card starts inside its first chunk and runs to the chunk's end.
            walks[card] = {"chunks": chunks, "firsts": firsts, "pos": 1, "bal": last0[0]["end_c"]}
        else:
            # The card starts at the first row of its first chunk.
            walks[card] = {"chunks": chunks, "firsts": firsts, "pos": 0,
                           "bal": firsts[chunks[0]]["open_c"]}
    starts: dict[tuple[int, int], int] = {}
    while True:
        requests = {}
        for card, w in walks.items():
            while w["pos"] < len(w["chunks"]):
                k = w["chunks"][w["pos"]]
                if w["pos"] > 0:
                    starts[(k, card)] = w["bal"]
                if w["pos"] == len(w["chunks"]) - 1:
                    w["pos"] += 1
                    break
                f = w["firsts"][k]
                if f["seg_max"] is None or w["bal"] + f["seg_max"] <= f["limit_c"]:
                    w["bal"] += f["seg_sum"]
                    w["pos"] += 1
                else:
                    requests[k] = (card, w["bal"])
                    break
        if not requests:
            return starts
        ends = exact_end(requests)
        for k, (card, _) in requests.items():
            walks[card]["bal"] = ends[k]
            walks[card]["pos"] += 1


def fold_chunks(starts: dict[tuple[int, int], int]):
    """mapInArrow function: decide every row of a chunk, appending approved and bal_c."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur = object()
        bal = 0
        for rb in batches:
            if rb.num_rows == 0:
                continue
            chunks, cards, amt, lim, opn, scr = _columns(rb)
            approved = [False] * len(cards)
            out = [0] * len(cards)
            for i in range(len(cards)):
                c = cards[i]
                if c != cur:
                    cur = c
                    bal = starts.get((chunks[i], c), opn[i])
                a = amt[i]
                if not scr[i] and bal + a <= lim[i]:
                    bal += a
                    approved[i] = True
                out[i] = bal
            yield (rb.append_column("approved", pa.array(approved, pa.bool_()))
                   .append_column("bal_c", pa.array(out, pa.int64())))
    return run


ship_by_value(__name__)
