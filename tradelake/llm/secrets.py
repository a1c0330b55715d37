"""Secrets in texts: known patterns, and strings whose characters look random.

Everything is a Spark expression. A pattern's matches and the text between them
alternate, so the lengths of both give each match's place. Long runs of key
characters are candidates. A window slides over each, and the number of times each
character occurs in it is kept up to date as one enters and one leaves; so is the
sum that its Shannon entropy follows from. Each class of characters has a threshold
of its own, and what an allow-list knows as harmless is passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.json import once
from tradelake.llm.tables import read

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))"""
VALUE = r"""^(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Character classes of candidates, the first that fits counts: a pattern for the whole string, and the least entropy in bits.
CLASSES = (("hex", r"^[0-9a-fA-F]+$", 3.0), ("letters", r"^[A-Za-z]+$", 4.1), ("mixed", r"^.+$", 3.7))
#: Harmless strings: placeholders, identifiers in the 8-4-4-4-12 form, and rulers.
ALLOWED = (r"(?i)example|sample|placeholder|changeme|xxxx", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[^A-Za-z0-9]*$")
#: What words joined by single marks do not have, each lower case but for its first letter. Strings without any of it are harmless too.
UNLIKE_WORDS = r"[^A-Za-z_/=+-]|^[-_/=+]|[-_/=+]$|[-_/=+]{2}|[A-Za-z][A-Z]|[A-Z](?![a-z])"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """The matches of ``pattern``, in order, as structs of start, kind, end and the matched text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("before"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = F.when(F.size(done) == 0, F.lit(0)).otherwise(F.element_at(done, -1)["end"]) + F.length(pair["before"])
        return F.concat(done, F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"))))

    return F.when(text.rlike(pattern), F.aggregate(pairs, none, step)).otherwise(none)


def peak_entropy(text: Column, window: int = 20) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` neighbouring characters of an ASCII string of at least that length.

    With n characters in the window and c of each kind, it is log2(n) - sum(c * log2(c)) / n.
    The time this takes grows in proportion to the string's length.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    finish = lambda s: F.log2(F.lit(float(window))) - s["least"] / window

    def step(state: Column, move: Column) -> Column:
        """One character enters the window, and one leaves it, if it was full."""
        counts, enters, leaves = state["counts"], move["enters"], move["leaves"]
        more, less = F.get(counts, enters), F.get(counts, leaves)
        change = term(more + 1) - term(more) + F.when(leaves.isNull(), F.lit(0.0)).otherwise(term(less - 1) - term(less))
        total = state["sum"] + F.when(enters.eqNullSafe(leaves), F.lit(0.0)).otherwise(change)
        counts = F.transform(counts, lambda c, i: c + (i == enters).cast("int") - i.eqNullSafe(leaves).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"), F.when(move["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    def moves(codes: Column) -> Column:
        return F.transform(codes, lambda c, i: F.struct(
            c.alias("enters"), F.get(codes, i - window).alias("leaves"), (i >= window - 1).alias("full")))

    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    return once(codes, lambda c: F.aggregate(moves(c), start, step, finish))


def _random_looking(text: Column) -> Column:
    least = F.coalesce(*[F.when(text.rlike(pattern), F.lit(bits)) for _, pattern, bits in CLASSES])
    harmless = ~text.rlike(UNLIKE_WORDS)
    for pattern in ALLOWED:
        harmless = harmless | text.rlike(pattern)
    return F.when(harmless, F.lit(False)).otherwise(peak_entropy(text) >= least)


def secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``, an array of ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``match``, ordered by start and kind.

    Places count characters, the end exclusive. Random-looking strings inside a
    span of a known pattern are not repeated. NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_value = lambda s: F.length(F.regexp_replace(s["match"], VALUE, "")) >= 6
    found = docs.withColumn("_known", F.concat(
        F.filter(_spans(text, ASSIGN, 0), long_value), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))
    inside = lambda s: F.exists(F.col("_known"), lambda k: (k["start"] <= s["start"]) & (s["end"] <= k["end"]))
    entropy = F.filter(_spans(text, CANDIDATE, 3), lambda s: ~inside(s) & _random_looking(s["match"]))
    return found.withColumn("spans", F.array_sort(F.concat("_known", entropy))).drop("_known")


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known kind, and where all of them stand."""
    found = secret_spans(read(spark, folder, "documents")).select("doc_id", "spans")
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(told(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
