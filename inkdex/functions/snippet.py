"""Best-passage selection for search results, as one Spark expression.

A body is cut into fragments while walking its kept tokens: the first
fragment starts at offset 0, and a token that ends more than ``max_bytes``
UTF-8 bytes after the current fragment's start opens a new fragment at that
token. A fragment ends with its last token and scores the sum of the weights
of the query terms it holds. The snippet is the original text of the best
fragment (the earliest on a tie, comparing scores at 12 decimals), or ``''``
when no fragment holds a query term.

Fragment boundaries depend on the previous boundary, so this is a fold
(``aggregate``) over the body's tokens rather than a window. It runs inside
the JVM and only for the few notes that survive the top-k cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkdex.functions.text import MAX_TOKEN_BYTES, PIECE_REGEX, lower_term

SNIPPET_BYTES = 150


def _pieces(body: Column, weights: Column, max_token_bytes: int) -> Column:
    """Array of per-token structs: separator and token sizes, kept flag, weight."""
    text = F.coalesce(body, F.lit(""))
    seps = F.regexp_extract_all(text, F.lit(PIECE_REGEX), 1)
    toks = F.regexp_extract_all(text, F.lit(PIECE_REGEX), 2)

    def piece(sep: Column, tok: Column) -> Column:
        kept = F.octet_length(tok) < F.lit(max_token_bytes)
        weight = F.when(kept, F.coalesce(F.try_element_at(weights, lower_term(tok)), F.lit(0.0)))
        return F.struct(
            F.length(sep).cast("bigint").alias("sc"),
            F.octet_length(sep).cast("bigint").alias("sb"),
            F.length(tok).cast("bigint").alias("tc"),
            F.octet_length(tok).cast("bigint").alias("tb"),
            kept.alias("kept"),
            F.coalesce(weight, F.lit(0.0)).alias("w"),
        )

    return F.zip_with(seps, toks, piece)


def best_fragment(body: Column, weights: Column, max_bytes: int = SNIPPET_BYTES,
                  max_token_bytes: int = MAX_TOKEN_BYTES) -> Column:
    """Snippet of ``body`` for query terms weighted by the map ``weights``.

    ``weights`` maps an analysed term to its weight (``1 / (1 + df)``).
    """
    zero_l = F.lit(0).cast("bigint")
    zero_d = F.lit(0.0)
    init = F.struct(
        zero_l.alias("cur_c"), zero_l.alias("cur_b"),
        zero_l.alias("fs_c"), zero_l.alias("fs_b"), zero_l.alias("fe_c"), zero_d.alias("fsc"),
        zero_d.alias("best"), zero_l.alias("best_s"), zero_l.alias("best_e"),
    )

    def better(st: Column) -> Column:
        return F.round(st["fsc"], 12) > F.round(st["best"], 12)

    def step(st: Column, p: Column) -> Column:
        ts_c = st["cur_c"] + p["sc"]
        ts_b = st["cur_b"] + p["sb"]
        te_c = ts_c + p["tc"]
        te_b = ts_b + p["tb"]
        opens = p["kept"] & ((te_b - st["fs_b"]) > F.lit(max_bytes))
        close_wins = opens & better(st)
        return F.struct(
            te_c.alias("cur_c"),
            te_b.alias("cur_b"),
            F.when(opens, ts_c).otherwise(st["fs_c"]).alias("fs_c"),
            F.when(opens, ts_b).otherwise(st["fs_b"]).alias("fs_b"),
            F.when(p["kept"], te_c).otherwise(st["fe_c"]).alias("fe_c"),
            F.when(opens, p["w"]).otherwise(st["fsc"] + p["w"]).alias("fsc"),
            F.when(close_wins, st["fsc"]).otherwise(st["best"]).alias("best"),
            F.when(close_wins, st["fs_c"]).otherwise(st["best_s"]).alias("best_s"),
            F.when(close_wins, st["fe_c"]).otherwise(st["best_e"]).alias("best_e"),
        )

    def finish(st: Column) -> Column:
        last_wins = better(st)
        score = F.when(last_wins, st["fsc"]).otherwise(st["best"])
        start = F.when(last_wins, st["fs_c"]).otherwise(st["best_s"])
        end = F.when(last_wins, st["fe_c"]).otherwise(st["best_e"])
        return F.when(score > F.lit(0.0), F.coalesce(body, F.lit("")).substr(
            (start + F.lit(1)).cast("int"), (end - start).cast("int"))).otherwise(F.lit(""))

    return F.aggregate(_pieces(body, weights, max_token_bytes), init, step, finish)
