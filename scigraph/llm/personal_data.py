"""Finding and masking personal data with DataFrame functions only.

Four kinds are found by exact rules: e-mail addresses, IP addresses, payment
card numbers and international phone numbers.  Credentials (keys, passwords,
tokens) have no exact rule.  Three kinds of weak labellers vote on every
long token and every value after a key word: its shape (regular expressions), the key word before it (a
gazetteer) and how it is written into the text (context).  Expectation
maximisation over the counts of vote patterns estimates how reliable each
labeller is; a logistic span classifier trained on the resulting
probabilities decides.  Spans found by the exact rules always stay.

Offsets are code points, end exclusive.  Null and empty texts have no spans.
Rows are handled one by one, so repeated rows and null ids are kept as they are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# \G and the look-behinds keep a long run of one character class from being
# tried again at each of its characters; possessive groups keep the stack flat.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

SECRET_WORD = r"(?i:password|passwd|pwd|secret|token|api_?key|access_?key|auth(?!or)|credential|bearer)"
# A long token, with the assignment before it if there is one.  After a key word a
# short value with a digit will do.  Signs belong to a token only between letters
# and digits, but for the equals signs that fill up base64.
_TOKEN = r"[A-Za-z0-9]++(?:[_/+.=-]++[A-Za-z0-9]++)*+={0,2}+"
SECRET = (r"(?<![A-Za-z0-9_])(?:"
          rf"(?=[A-Za-z_]{{0,24}}{SECRET_WORD})[A-Za-z_]{{2,30}}\x20?[=:]\x20?[\x22']?(?=[A-Za-z_/+.=-]{{0,40}}[0-9])(?=[A-Za-z0-9_/+.=-]{{6}}){_TOKEN}"
          rf"|(?:[A-Za-z_]{{2,30}}\x20?[=:]\x20?)?[\x22']?(?<![A-Za-z0-9])(?=[A-Za-z0-9_/+.=-]{{16}}){_TOKEN})")
SECRET_SHAPE = (r"(?:AKIA[0-9A-Z]{16}|[0-9a-f]{18}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|gh[pousr]_[0-9A-Za-z]{36}"
                r"|[a-z]{2}_(?:live|test)_[0-9A-Za-z]{16,})$")

SPANS = "array<struct<kind:string,start:bigint,stop:bigint,found:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda acc, i: acc + F.when(
        i % 2 == 0, F.substr(padded, i, F.lit(1))).otherwise(F.substr(doubled, i, F.lit(1))).cast("int"))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(found)).between(16, 19), _passes_luhn(_digits(found))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _spans(text: Column, pattern: str, kind: str, valid) -> Column:
    """All matches of ``pattern`` that pass ``valid``, with their code-point offsets.

    Matches are marked with control characters and the text is split at the
    marks; the lengths of the pieces add up to the offsets.
    """
    clean = F.translate(F.coalesce(text, F.lit("")), "\x01\x02", "\x03\x03")
    pieces = F.split(F.regexp_replace(clean, pattern, "\x01\x02$0\x01"), "\x01", -1)
    state = f"struct<at:bigint,spans:{SPANS}>"

    def step(acc, piece):
        hit = piece.startswith("\x02")
        found = F.substr(piece, F.lit(2))
        stop = acc["at"] + F.length(piece) - F.when(hit, 1).otherwise(0)
        span = F.struct(F.lit(kind).alias("kind"), acc["at"].alias("start"), stop.alias("stop"), found.alias("found"))
        spans = F.when(hit & valid(found), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans")).cast(state)

    start = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)
    return F.aggregate(pieces, start, step, lambda acc: acc["spans"])


def exact_spans(text: Column) -> Column:
    """Spans of the four exact kinds, by kind and then by start."""
    return F.concat(*[_spans(text, PATTERNS[k], k, lambda found, k=k: _valid(k, found)) for k in KINDS])


def _votes(found: Column) -> list[Column]:
    """1 for, 0 against, -1 no opinion: shape, key word, assignment or quotes, mix of digits and letters."""
    token = F.regexp_replace(found, "^(?:[A-Za-z_]+\x20?[=:]\x20?)?[\x22']?", "")
    key = F.regexp_extract(found, "^([A-Za-z_]+)\x20?[=:]", 1)
    digits = F.length(_digits(token)) / F.length(token)
    # Shape and mix tell nothing about values as short as a password.
    short = F.length(token) < 16
    return [
        F.when(short, -1).otherwise(found.rlike(SECRET_SHAPE).cast("int")),
        F.when(key == "", -1).otherwise(key.rlike(SECRET_WORD).cast("int")),
        F.when(found.rlike("[=:\x22']"), 1).otherwise(-1),
        F.when(short, -1).otherwise((digits.between(0.1, 0.9) & token.rlike("[0-9][A-Za-z]+[0-9]")).cast("int")),
    ]


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is real for every vote pattern, by expectation maximisation.

    ``counts`` holds how often each pattern of votes occurs.  Labellers are taken
    as independent given the truth; the first guess is the majority vote.
    """
    prob = {v: (0.5 + sum(x == 1 for x in v)) / (1.0 + sum(x >= 0 for x in v)) for v in counts}
    for _ in range(rounds):
        real = sum(n * prob[v] for v, n in counts.items())
        total = sum(counts.values())
        prior = min(max((real + 1) / (total + 2), 0.01), 0.99)
        yes, no = [], []
        for j in range(len(next(iter(counts), ()))):
            cast = [(v[j], n, prob[v]) for v, n in counts.items() if v[j] >= 0]
            yes.append((sum(n * p for x, n, p in cast if x) + 2) / (sum(n * p for _, n, p in cast) + 3))
            no.append((sum(n * (1 - p) for x, n, p in cast if x) + 1) / (sum(n * (1 - p) for _, n, p in cast) + 3))
        for v in counts:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log((yes[j] if x else 1 - yes[j]) / (no[j] if x else 1 - no[j])) for j, x in enumerate(v) if x >= 0)
            prob[v] = 1 / (1 + math.exp(-max(min(odds, 50.0), -50.0)))
    return prob


def _features(votes: list[Column]) -> list[Column]:
    return [F.when(v == 1, 1.0).when(v == 0, -1.0).otherwise(0.0) for v in votes]


def train_secret_classifier(docs: DataFrame, text_col: str = "text") -> list[float]:
    """Weights (then the intercept) of the span classifier, learned from all texts without labels.

    The corpus is reduced to the counts of vote patterns, at most 81 rows.
    Without any candidate the classifier refuses everything.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(SECRET), F.lit(0))).alias("found"))
    names = [f"v{i}" for i in range(4)]
    patterns = found.select(*[v.alias(n) for v, n in zip(_votes(F.col("found")), names)])
    counts = {tuple(r[:4]): r[4] for r in patterns.groupBy(*names).count().collect()}
    if not counts:
        return [0.0] * 4 + [-1.0]
    prob = estimate_reliability(counts)
    rows = [(*[float((x == 1) - (x == 0)) for x in v], label, weight)
            for v, n in counts.items() for label, weight in ((1.0, n * prob[v]), (0.0, n * (1 - prob[v]))) if weight > 0]
    table = docs.sparkSession.sql("SELECT * FROM VALUES " + ",".join(
        "(" + ",".join(f"{x!r}D" for x in r) + ")" for r in rows) + " AS t(v0, v1, v2, v3, label, weight)")
    if len({r[4] for r in rows}) < 2:
        return [0.0] * 4 + [1.0 if rows[0][4] else -1.0]
    table = table.select(array_to_vector(F.array(*names)).alias("features"), "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(table)
    return [*map(float, model.coefficients.toArray()), float(model.intercept)]


def secret_spans(text: Column, weights: list[float]) -> Column:
    """Tokens that the classifier takes for credentials."""
    def real(found):
        score = reduce(lambda a, b: a + b, [w * f for w, f in zip(weights, _features(_votes(found)))])
        return score + weights[-1] > 0

    return _spans(text, SECRET, "secret", real)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``exact`` and ``secrets``, arrays of (kind, start, stop, found), to every row."""
    weights = train_secret_classifier(docs, text_col)
    return docs.withColumns({"exact": exact_spans(F.col(text_col)), "secrets": secret_spans(F.col(text_col), weights)})


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_report(spark, root: str) -> DataFrame:
    """Per document: counts of each exact kind, a digest of those spans, and the list of all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    kinds = F.transform("exact", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("exact")), 256).alias("base_sha256"),
                        _span_list(F.concat("exact", "secrets")).alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with every group of overlapping spans replaced by the kind of its first one."""
    def step(acc: Column, span: Column) -> Column:
        fresh = span["start"] >= acc["at"]
        before = F.substr(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        return F.struct(F.greatest(acc["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], before, F.lit("<"), span["kind"], F.lit(">"))).otherwise(acc["out"]).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, step, lambda acc: F.concat(acc["out"], F.substr(text, (acc["at"] + 1).cast("int"))))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span with its kind in angle brackets, for example ``<email>``; other text stays.

    All kinds are found on the original text before anything is replaced.  Where spans overlap, their
    whole extent gives way to one placeholder, with the kind that starts first.  Null texts stay null.
    """
    weights, text = train_secret_classifier(docs, text_col), F.col(text_col)
    # The list of spans is bound once, so that it is neither computed twice nor kept as a column.
    found = F.array(F.concat(exact_spans(text), secret_spans(text, weights)))
    return docs.withColumn(text_col, F.transform(found, lambda s: F.when(F.size(s) > 0, _masked(text, s)).otherwise(text))[0])
