"""Find personal data by fixed formats and by the contexts they appear in.

E-mail addresses, network addresses, card and phone numbers of a fixed format are the
seeds.  The words before a seed form a pattern.  Other strings that could be such an
identifier, but miss the format, are linked to the patterns before them.  Patterns and
strings then rate each other for a few rounds: a pattern is as good as the strings it
introduces, and a string is as good as its best patterns.  Strings behind sure patterns
are found too, and count as seeds for the patterns of the next round.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.storage import saved
from encore.session import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 3
SURE = 0.8

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![^\s(\"'<])(?=[A-Za-z_+.-]*+[0-9@])[A-Za-z0-9@_+./-]++")
WORD = re.compile(r"\S+")
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("context", pa.string()),
                  ("value", pa.string()), ("seed", pa.bool_())])


def passes_luhn(digits: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_octet(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses.  Each ``@`` is extended to the left, so long words cost no retries."""
    out, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            out.append((start, m.end()))
            end = m.end()
    return out


def seeds(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier in its fixed format, by kind and start."""
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    return ([("email", *s) for s in emails(text)]
            + [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(is_octet(p) for p in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) > 15 and 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15])


def candidate_kind(value: str) -> str | None:
    """The kind of identifier a string could be, judged by its characters only."""
    digits = sum("0" <= c <= "9" for c in value)
    if "@" in value.strip("@"):
        return "email"
    if not re.fullmatch("[0-9+./-]+", value):
        return None
    if value.count(".") == 3:
        return "ip"
    return "card" if 12 <= digits <= 19 else "phone" if 6 <= digits < 12 else None


def contexts(text: str, starts: list[int], stops: list[int]) -> list[str]:
    """For each span, in ascending order, the two words before it, lower-cased, with digits as 0.

    Text that touches the span is a word too.  It begins after the span before it, and only
    the first span of a word sees earlier words, so no word is read more than three times.
    """
    out, before, words, done = [], ["", ""], WORD.finditer(text), 0
    word = next(words, None)
    for start, stop in zip(starts, stops):
        while word and word.end() <= start:
            before = [before[1], text[max(word.start(), done):word.end()]]
            word = next(words, None)
        touching = text[max(word.start(), done):start] if word else ""
        seen = [before[1], touching] if touching else before
        out.append(re.sub("[0-9]+", "0", " ".join(filter(None, seen)).lower()))
        if word and word.start() < stop:
            before = ["", ""]
        done = max(done, stop)
    return out


def extract(text: str | None) -> list[dict]:
    """Seeds of a text and other strings that could be identifiers, with their contexts."""
    text = text or ""
    known = seeds(text)
    found = [(*s, True) for s in known]
    taken = sorted(s[1:] for s in known)
    at = 0
    for m in CANDIDATE.finditer(text):
        start, stop = m.start(), m.start() + len(m[0].rstrip("./-"))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if (at == len(taken) or taken[at][0] >= stop) and (kind := candidate_kind(text[start:stop])):
            found.append((kind, start, stop, False))
    places = sorted({(a, b) for _, a, b, _ in found})
    context = dict(zip(places, contexts(text, *zip(*places)))) if places else {}
    return [{"kind": k, "start": a, "stop": b, "context": context[a, b], "value": text[a:b], "seed": seed}
            for k, a, b, seed in found]


def sure_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Contexts (``kind``, ``context``) that nearly always introduce an identifier.

    ``mentions`` links contexts to strings.  A context needs at least three different sure
    strings.  Its score is the mean score of all its different strings.  A string scores 1 as
    a seed or once it is sure, else as its best context does.
    """
    links = saved(mentions.where("context != ''").groupBy("kind", "context", "value").agg(F.max("seed").alias("seed")),
                  "identifier-contexts")
    values = links.groupBy("kind", "value").agg(F.max("seed").cast("int").cast("double").alias("score"))
    for _ in range(rounds):
        patterns = saved(links.join(values, ["kind", "value"]).groupBy("kind", "context")
                         .agg(F.avg("score").alias("score"), F.count_if(F.col("score") == 1).alias("sure"))
                         .where(F.col("sure") >= LEAST_SEEDS).drop("sure"), "identifier-patterns")
        score = F.when(F.col("seed") | (F.col("score") >= SURE), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        values = links.join(patterns, ["kind", "context"], "left").groupBy("kind", "value").agg(F.max(score).alias("score"))
    return patterns.where(F.col("score") >= SURE).select("kind", "context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all ``spans`` (kind, start, stop, seed) of each text, by kind and start.

    Positions count code points, the end exclusive.  Null and empty texts have no spans.
    Repeated rows come back as often as they came.
    """
    @arrow_udf("array<struct<kind:string,start:int,stop:int,context:string,value:string,seed:boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([extract(t.as_py()) for t in texts], pa.list_(SPAN))

    rows = saved(docs.select("doc_id", found("text").alias("found")), "identifiers")
    sure = sure_patterns(rows.select(F.explode("found").alias("f")).select("f.*")).withColumn("sure", F.lit(True))
    unseen = (rows.where("exists(found, f -> not f.seed)").select(F.xxhash64("doc_id", "found").alias("row"), F.explode(
        F.expr("filter(found, f -> not f.seed)")).alias("f")).select("row", "f.*").join(sure, ["kind", "context"])
        .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "stop", "seed")).alias("more")))
    order = F.expr("array_sort(spans, (a, b) -> int((array_position(kinds, a.kind) - array_position(kinds, b.kind)) * 2 "
                   "+ sign(a.start - b.start)))".replace("kinds", f"array{KINDS}"))
    known = F.expr("transform(filter(found, f -> f.seed), f -> struct(f.kind, f.start, f.stop, f.seed))")
    return (rows.withColumn("row", F.xxhash64("doc_id", "found")).join(unseen, "row", "left")
            .withColumn("spans", F.concat(known, F.coalesce("more", F.array())))
            .select("doc_id", order.alias("spans")))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of fixed formats, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["seed"])
    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(text(base), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))
