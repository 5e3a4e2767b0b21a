"""Secrets in texts, found with Spark's own functions: known forms and high entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in the order that breaks ties: pattern, group that is measured, least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Only texts that match these can hold a span of the form; they are quick to search for.
_HINTS = {"assign": r"""(?i:word|passwd|secret|token|key)["']?\x20*[:=]""", "access": "AKIA", "hex": r"[0-9a-f]{32}"}
#: Character classes of entropy spans: what a candidate looks like, and the bits per character a window needs.
CLASSES = {
    "hex_entropy": (r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])", 3.0),
    "base64_entropy": (r"(?<![0-9A-Za-z+/_=-])(?=[A-Za-z0-9+/_=-]{24})(?=[A-Za-z+/_-]*[0-9])"
                       r"(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]+", 3.8),
}
#: Candidates that are no secrets: links and paths, placeholders, digits alone, runs of the alphabet, unique ids.
ALLOWED = (r"(?i)https?:|www\.|/[a-z]+/[a-z]+/|example|sample|placeholder|x{6}|^[0-9]+$|0123456789|abcdefgh"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
WINDOW = 20


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Every match as (start, end, value, kind), in characters.

    The text is split at the matches, and the lengths of what lies between and of the
    matches add up to the places.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,kind:string>>")
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda a, b: F.struct(
        F.length(a).alias("gap"), b.alias("value")))
    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        end = start + F.length(m["value"])
        return F.struct(end.alias("at"), F.concat(s["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), m["value"].alias("value"), F.lit(kind).alias("kind")))).alias("spans"))

    return F.aggregate(steps, state, step, lambda s: s["spans"])


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits per character, of all windows of ``value``.

    The counts of characters are kept while the window slides. One character comes in and
    one leaves, and only their terms n * log2(n) of the sum change.
    """
    characters = F.split(value, "")
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    code = lambda c: F.least(F.ascii(c), F.lit(127)) + 1
    state = F.struct(F.array_repeat(F.lit(0), 128).alias("n"), F.lit(0.0).alias("s"), F.lit(1e9).alias("least"))

    def change(counts: Column, at: Column, by: int) -> Column:
        return F.transform(counts, lambda n, i: F.when(i == at - 1, n + by).otherwise(n))

    def step(x: Column, i: Column) -> Column:
        new = code(F.element_at(characters, i))
        n = F.element_at(x["n"], new)
        s = x["s"] + term(n + 1) - term(n)
        counts = change(x["n"], new, 1)
        old = code(F.element_at(characters, F.greatest(i - window, F.lit(1))))
        m = F.element_at(counts, old)
        leaves = i > window
        s = F.when(leaves, s + term(m - 1) - term(m)).otherwise(s)
        return F.struct(F.when(leaves, change(counts, old, -1)).otherwise(counts).alias("n"), s.alias("s"),
                        F.when(i >= window, F.least(x["least"], s)).otherwise(x["least"]).alias("least"))

    full = F.log2(F.lit(float(window)))
    return F.when(F.length(value) >= window, F.aggregate(
        F.sequence(F.lit(1), F.length(value)), state, step, lambda x: full - x["least"] / window)).otherwise(0.0)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in ``docs`` (doc_id, text).

    Returns (doc_id, spans) for every row: an array of (start, end, kind) in characters, end
    exclusive, by start and then in the order of ``FORMS`` and ``CLASSES``. Matches of a
    known form shorter than its least length are dropped. A candidate of an entropy class
    counts if one of its windows reaches the class's bits per character, unless the
    allow-list ``ALLOWED`` matches it. Null and empty texts have no spans, repeated rows are
    searched each, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string,kind:string>>")
    found = []
    for kind, (pattern, group, least) in FORMS.items():
        measured = lambda x: F.length(F.regexp_extract(x["value"], pattern, group)) >= least
        found.append(F.when(text.rlike(_HINTS[kind]), F.filter(_spans(text, kind, pattern), measured)).otherwise(none))
    for kind, (pattern, bits) in CLASSES.items():
        strong = lambda x: ~x["value"].rlike(ALLOWED) & (peak_entropy(x["value"]) >= bits)
        found.append(F.when(text.rlike(pattern), F.filter(_spans(text, kind, pattern), strong)).otherwise(none))
    order = F.array(*[F.lit(kind) for kind in [*FORMS, *CLASSES]])
    ranked = F.array_sort(F.transform(F.concat(*found), lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x["end"].alias("end"),
        x["kind"].alias("kind"))))
    return docs.select("doc_id", F.transform(ranked, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))).alias("spans"))
