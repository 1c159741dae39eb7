"""Positional inverted index as DataFrames.

An index is five tables, all keyed by the collection column ``notebook_id``
(every notebook is its own collection with its own statistics):

* ``notes``: ``notebook_id, path, title, body, mtime, section``, the stored
  fields used for fetching results and snippets.
* ``postings``: ``notebook_id, field, term, path, tf, positions`` plus
  ``dl_q``, the note's quantized field length, kept beside each posting so
  scoring needs no join with ``doc_lengths``.
* ``doc_lengths``: ``notebook_id, path, field, dl, dl_q`` for every note and
  text field, empty fields included.
* ``term_stats``: ``notebook_id, field, term, df, idf``.
* ``field_stats``: ``notebook_id, field, n_docs, n_tokens, avgdl``.

Postings are grouped per ``(notebook_id, field, term, path)``, one row per
term and note, never one array per term, so a word found in most notes does
not create a giant row. A note's postings depend on that note alone, so they are
built row by row, without a shuffle of tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkdex.functions.text import (
    MAX_TOKEN_BYTES,
    TEXT_FIELDS,
    analysed_terms,
    idf,
    is_kept,
    kept_token_count,
    lower_term,
    quantize_length,
    token_array,
)

NOTE_COLUMNS = ["notebook_id", "path", "title", "body", "mtime", "section"]
# Bytes of note text that one task turns into postings.
TASK_BYTES = 16 << 20
POSTING_COLUMNS = ["notebook_id", "field", "term", "path", "tf", "positions"]


def as_notes(df: DataFrame, collection: str | None = "notebook_id") -> DataFrame:
    """Project ``df`` onto the note record, adding NULL for missing fields.

    With ``collection=None`` every row belongs to collection 0.
    """
    cols = []
    for c in NOTE_COLUMNS:
        if c == "notebook_id":
            src = F.col(collection) if collection else F.lit(0)
            cols.append(src.cast("bigint").alias(c))
        elif c in df.columns:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return df.select(*cols)


def _field_texts(notes: DataFrame, fields=TEXT_FIELDS, extra: list[str] | None = None) -> DataFrame:
    """One row per note and text field: ``notebook_id, path, field, text``."""
    return notes.select(
        "notebook_id", "path", *(extra or []),
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text"))
                           for f in fields])),
    )


def tokenize(notes: DataFrame, fields=TEXT_FIELDS,
             max_token_bytes: int = MAX_TOKEN_BYTES) -> DataFrame:
    """Kept tokens of every note and text field.

    Returns ``notebook_id, path, field, pos, term``. NULL text is empty.
    ``posexplode`` numbers every run, then over-long runs are filtered out,
    so positions keep their gaps; all of it stays in generated code.
    """
    t = _field_texts(notes, fields)
    runs = t.select("notebook_id", "path", "field",
                    F.posexplode(token_array(F.col("text"))).alias("pos", "raw"))
    return runs.filter(is_kept(F.col("raw"), max_token_bytes)).select(
        "notebook_id", "path", "field", "pos", lower_term(F.col("raw")).alias("term"))


def doc_lengths(notes: DataFrame, fields=TEXT_FIELDS,
                max_token_bytes: int = MAX_TOKEN_BYTES) -> DataFrame:
    """Kept tokens per note and field, exact (``dl``) and quantized (``dl_q``).

    Computed row by row from the text, so it needs no shuffle; NULL and
    empty fields get 0.
    """
    t = _field_texts(notes, fields)
    dl = kept_token_count(F.col("text"), max_token_bytes)
    return t.select("notebook_id", "path", "field", dl.alias("dl")) \
        .withColumn("dl_q", quantize_length(F.col("dl")))


def tasks_for(notes: DataFrame) -> int:
    """Into how many tasks to deal saved notes, so that each gets a fixed share of their text.

    Text grows about tenfold as postings. Sorting those of one task then takes the same
    memory however many notes there are.
    """
    size = notes.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    return max(notes.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES + 1)


def build_postings(notes: DataFrame, fields=TEXT_FIELDS, max_token_bytes: int = MAX_TOKEN_BYTES,
                   tasks: int | None = None) -> DataFrame:
    """Positional postings with the note's quantized field length.

    Returns ``notebook_id, field, term, path, tf, positions, dl_q``. Each text is
    analysed and its tokens are grouped by term within its own row, so only the notes
    are shuffled, to ``tasks`` tasks, and a task holds the tokens of one text at a time.
    """
    notes = notes.repartition(*([tasks] if tasks else []), "notebook_id", "path")
    terms = F.transform(analysed_terms(F.col("text"), max_token_bytes), lambda t: F.struct(t["term"], t["pos"]))
    texts = _field_texts(notes, fields).select("notebook_id", "path", "field", F.sort_array(terms).alias("toks"))
    n = F.size("toks")
    term = lambda i: F.get("toks", i)["term"]
    # Equal terms stand together now; each group begins where the term changes.
    first = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (term(i) != term(i - 1)))
    groups = texts.filter(n > 0).select("*", first.alias("first"))

    def posting(begin: Column, k: Column) -> Column:
        tf = F.coalesce(F.get("first", k + 1), n) - begin
        return F.struct(term(begin).alias("term"), tf.cast("bigint").alias("tf"),
                        F.slice("toks", begin + 1, tf)["pos"].alias("positions"))

    return (groups.select("notebook_id", "path", "field", quantize_length(n).alias("dl_q"),
                          F.inline(F.transform("first", posting)))
            .select("notebook_id", "field", "term", "path", "tf", "positions", "dl_q"))


def field_stats(doc_lens: DataFrame) -> DataFrame:
    """Note count, token count and mean length per collection and field."""
    return with_mean_length(doc_lens.groupBy("notebook_id", "field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("dl").cast("bigint").alias("n_tokens")))


def with_mean_length(counts: DataFrame) -> DataFrame:
    """Add ``avgdl`` to note and token counts."""
    return counts.withColumn("avgdl", F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs")))


def term_stats(postings: DataFrame, fstats: DataFrame) -> DataFrame:
    """Document frequency and IDF per collection, field and term.

    ``N`` counts all live notes of the collection, empty fields included.
    """
    return with_idf(postings.groupBy("notebook_id", "field", "term").agg(F.count(F.lit(1)).alias("df")), fstats)


def with_idf(df: DataFrame, fstats: DataFrame) -> DataFrame:
    """Add ``idf`` to document frequencies."""
    n = fstats.select("notebook_id", "field", "n_docs")
    return (df.join(n, ["notebook_id", "field"])
            .select("notebook_id", "field", "term", "df",
                    idf(F.col("n_docs"), F.col("df")).alias("idf")))


@dataclass
class Index:
    """The five index tables of one or many collections."""

    notes: DataFrame
    postings: DataFrame
    doc_lengths: DataFrame
    term_stats: DataFrame
    field_stats: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "notes": self.notes,
            "postings": self.postings,
            "doc_lengths": self.doc_lengths,
            "term_stats": self.term_stats,
            "field_stats": self.field_stats,
        }

    def public_postings(self) -> DataFrame:
        """Postings in their published shape (without the stored length)."""
        return self.postings.select(*POSTING_COLUMNS)


def build_index(notes: DataFrame, fields=TEXT_FIELDS, max_token_bytes: int = MAX_TOKEN_BYTES,
                tasks: int | None = None) -> Index:
    """Index ``notes`` (``notebook_id, path, title, body, mtime, section``) in ``tasks`` tasks."""
    notes = notes.select(*NOTE_COLUMNS)
    postings = build_postings(notes, fields, max_token_bytes, tasks)
    lens = doc_lengths(notes, fields, max_token_bytes)
    fstats = field_stats(lens)
    return Index(notes, postings, lens, term_stats(postings, fstats), fstats)


def over_long_tokens(notes: DataFrame, fields=TEXT_FIELDS,
                     max_token_bytes: int = MAX_TOKEN_BYTES) -> DataFrame:
    """Tokens the analyser drops for length, as written, with their positions."""
    t = _field_texts(notes, fields)
    runs = t.select("notebook_id", "path", "field",
                    F.posexplode(token_array(F.col("text"))).alias("pos", "token"))
    return (runs.filter(~is_kept(F.col("token"), max_token_bytes))
            .select("notebook_id", "path", "field", F.col("pos").cast("int").alias("pos"),
                    "token", F.octet_length("token").cast("int").alias("byte_length")))


def term_dictionary(postings: DataFrame, field: str = "body") -> DataFrame:
    """Per collection and term of ``field``: document and collection frequency."""
    return (postings.filter(F.col("field") == field)
            .groupBy("notebook_id", "term")
            .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")))


def top_terms(postings: DataFrame, n: int = 20, field: str = "body") -> DataFrame:
    """Each collection's ``n`` most widespread terms (df, then cf, then term)."""
    d = term_dictionary(postings, field)
    w = Window.partitionBy("notebook_id").orderBy(F.desc("df"), F.desc("cf"), F.asc("term"))
    return (d.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("notebook_id", F.col("rank").cast("int").alias("rank"), "term", "df", "cf"))


def index_size(ix: Index) -> DataFrame:
    """Live notes, vocabulary, postings, tokens and body bytes per collection."""
    notes = (ix.notes.groupBy("notebook_id")
             .agg(F.count(F.lit(1)).alias("live_notes"),
                  F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint")
                  .alias("body_bytes")))
    post = ix.postings.groupBy("notebook_id").agg(F.count(F.lit(1)).alias("postings"))
    vocab = (ix.term_stats.filter(F.col("field") == "body").groupBy("notebook_id")
             .agg(F.count(F.lit(1)).alias("body_terms")))
    toks = ix.doc_lengths.groupBy("notebook_id").agg(F.sum("dl").cast("bigint").alias("tokens"))
    out = (notes.join(post, "notebook_id", "left").join(vocab, "notebook_id", "left")
           .join(toks, "notebook_id", "left"))
    return out.select(
        "notebook_id", "live_notes",
        F.coalesce("body_terms", F.lit(0)).cast("bigint").alias("body_terms"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        "body_bytes",
    )
