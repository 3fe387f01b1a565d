"""Personal data in texts: validated formats, and further candidates judged by boosted trees.

Everything runs as SQL expressions on the rows themselves; texts are never
shuffled.  Five steps:

1. Base formats (email, ip, card, phone) are matched and validated: number
   ranges, digit counts, check digits.  What passes is always reported.
2. High-recall generators propose further spans, which may overlap others:
   long tokens with digits (``secret``), written-out email addresses, phone
   numbers without a country sign, and the cards and ips that stand between
   other numbers, so that the base match around them fails.
3. Every candidate has features of its format and of the text before it.
4. Gradient-boosted trees learn from candidates whose nature is certain:
   validated and failing base matches, tokens assigned to a credential name or
   made only of digits, and validated numbers inside longer ones, by how their
   digits are grouped.  They are counted by features over all
   documents, so the training table stays small whatever the corpus.
5. For each kind the lowest probability with enough precision among the
   certain candidates is the threshold for the uncertain ones.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base kinds in the order in which spans with equal starts are listed.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret"]

# Possessive repeats and a start at a run's first character (or where the last match ended)
# find the same matches as the plain patterns, in linear time on long runs.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Further candidates: pattern, and what a text must hold for the pattern to be tried.
GENERATORS = {
    "secret": (r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+", "[0-9]"),
    "email": (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++"
              r"(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++", r"[(\[]at[)\]]"),
    "phone": (r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])", "[0-9]"),
}

#: Numbers joined by dots, more than an ip has.
DOTTED = r"(?<![0-9])(?<![0-9]\.)[0-9]++(?:\.[0-9]++){4,}+"

#: Candidates inside a longer match: what is looked at from each digit group on, and what may start there.
INSIDE = {
    "ip": (r"[0-9]++(?:\.[0-9]++){0,3}+", [r"^[0-9]++(?:\.[0-9]++){3}$"]),
    "card": ("[0-9][0-9 -]{0,37}", [f"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])" for n in range(14, 20)]),
}

OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: SQL conditions on a match ``x.value``.
VALID = {
    "email": "true",
    "ip": rf"x.value RLIKE r'^{OCTET}(\.{OCTET}){{3}}$'",
    "card": "length(regexp_replace(x.value, '[^0-9]', '')) BETWEEN 14 AND 19"
            " AND luhn_check(regexp_replace(x.value, '[^0-9]', ''))",
    "phone": "length(regexp_replace(x.value, '[^0-9]', '')) BETWEEN 10 AND 15",
}

#: How digits are grouped on cards, and a short group before the last, which no card has.
CARD_GROUPS = "^([0-9]{14,19}|[0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$"
SHORT_GROUP = "(^|[ -])[0-9]{1,3}[ -]"

CREDENTIAL = "(?i)(password|passwd|secret|token|api.?key)[^A-Za-z0-9]{0,3}[=:][^A-Za-z0-9]{0,3}$"

#: Features of a candidate ``x`` with its ``value``, ``kind`` and the text ``before`` it, capped so that few differ.
FEATURES = {
    "kind": f"array_position(array({', '.join(map(repr, KINDS))}), x.kind)",
    "length": "least(length(x.value), 48)",
    "digits": "least(length(regexp_replace(x.value, '[^0-9]', '')), 24)",
    "capitals": "least(length(regexp_replace(x.value, '[^A-Z]', '')), 24)",
    "marks": "least(length(regexp_replace(x.value, '[A-Za-z0-9]', '')), 8)",
    "credential": f"int(x.before RLIKE '{CREDENTIAL}')",
    "assigned": "int(x.before RLIKE '[=:][^A-Za-z0-9]{0,3}$')",
    "valid": f"int(CASE x.kind {' '.join(f'WHEN {kind!r} THEN {sql}' for kind, sql in VALID.items())} ELSE false END)",
}

TREES, DEPTH, MIN_PRECISION = 8, 3, 0.95

NO_SPANS = "CAST(array() AS array<struct<start:int,end:int,kind:string,value:string,before:string>>)"

#: Elements that are added up at a time.
CHUNK = 64


def let(name: str, value: str, sql: str) -> str:
    """``sql``, in which ``name`` stands for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {sql})[0]"


def with_places(parts: str, step: str, found: str) -> str:
    """SQL for ``found``, computed for every element ``x`` of an array with the place ``at`` before it.

    ``step`` is the place behind ``x``.  An array of places that grew with every element
    would be copied each time, so chunks are added up apart: the time stays in
    proportion to the number of elements.
    """
    # A slice costs as much as the whole array, so large chunks are cut first and small ones from them.
    cut = "transform(sequence(0, greatest(size({0}) - 1, 0) div {1}), {2} -> {3})"
    small = cut.format("q", CHUNK, "c", f"slice(q, int(c) * {CHUNK} + 1, {CHUNK})")
    chunks = f"flatten({cut.format('p', CHUNK ** 2, 'b', let('q', f'slice(p, int(b) * {CHUNK ** 2} + 1, {CHUNK ** 2})', small))})"
    behind = f"aggregate(chunk, past.at, (at, x) -> int({step}))"
    inside = (f"aggregate(chunk, named_struct('at', past.at, 'places', CAST(array() AS array<int>)), (done, x) -> named_struct("
              f"'at', {let('at', 'done.at', f'int({step})')}, 'places', concat(done.places, array(done.at))), done -> done.places)")
    places = (f"aggregate({chunks}, named_struct('at', 0, 'places', CAST(array() AS array<array<int>>)), (past, chunk) -> named_struct("
              f"'at', {behind}, 'places', concat(past.places, array({inside}))), past -> flatten(past.places))")
    return let("p", parts, f"zip_with(p, {places}, (x, at) -> {found})")


def matches(text: str, pattern: str, kind: str, needs: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in column ``text``, with their places.

    A text's matches and the pieces between them, added up, give the places.
    """
    parts = (f"filter(zip_with(regexp_extract_all({text}, r'{pattern}', 0), split({text}, r'{pattern}'), "
             "(value, gap) -> named_struct('value', value, 'gap', gap)), x -> x.value IS NOT NULL)")
    end = "at + length(x.gap) + length(x.value)"
    span = f"named_struct('start', at + length(x.gap), 'end', {end}, 'kind', '{kind}', 'value', x.value, 'before', right(x.gap, 24))"
    return F.expr(f"IF({text} RLIKE r'{needs}', {with_places(parts, end, span)}, {NO_SPANS})")


def matches_inside(found: str, kind: str) -> Column:
    """Valid candidates, overlapping ones too, that start and end with whole digit groups of the matches ``found``.

    Digit groups are parted by one character, so their lengths give the places.
    """
    rest, patterns = INSIDE[kind]
    values = ", ".join(f"named_struct('value', regexp_extract(x.rest, r'{pattern}', 0))" for pattern in patterns)
    parts = (f"zip_with(regexp_extract_all(whole.value, '[0-9]+', 0), regexp_extract_all(whole.value, r'(?<![0-9])(?=({rest}))', 1), "
             "(digits, rest) -> named_struct('digits', digits, 'rest', rest))")
    valid = f"filter(array({values}), x -> x.value != '' AND {VALID[kind]})"
    spans = (f"transform({valid}, y -> named_struct('start', whole.start + at, 'end', whole.start + at + length(y.value), "
             f"'kind', '{kind}', 'value', y.value, 'before', right(concat(whole.before, left(whole.value, at)), 24)))")
    return F.expr(f"flatten(transform({found}, whole -> flatten({with_places(parts, 'at + length(x.digits) + 1', spans)})))")


def with_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``_matched`` (base matches with ``valid``) and ``_proposed`` (further candidates) to each row."""
    needs = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
    docs = docs.withColumn("_text", F.coalesce(text_col, F.lit("")))
    docs = docs.withColumns({f"_{kind}": matches("_text", pattern, kind, needs[kind])
                             for kind, pattern in BASE_PATTERNS.items()})
    docs = docs.withColumns({f"_more_{kind}": matches("_text", pattern, kind, need)
                             for kind, (pattern, need) in GENERATORS.items()})
    docs = docs.withColumn("_dotted", matches("_text", DOTTED, "ip", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]+\.[0-9]"))
    inside = [matches_inside("_dotted", "ip"),
              matches_inside(f"filter(_card, x -> length(x.value) > 14 AND NOT ({VALID['card']}))", "card")]
    judged = [F.expr(f"transform(_{kind}, x -> named_struct('x', x, 'valid', {VALID[kind]}))") for kind in BASE_KINDS]
    return (docs.withColumn("_matched", F.concat(*judged))
            .withColumn("_proposed", F.concat(*[f"_more_{kind}" for kind in GENERATORS], *inside))
            .drop("_dotted", *[f"_{kind}" for kind in BASE_KINDS], *[f"_more_{kind}" for kind in GENERATORS]))


def certain_candidates(candidates: DataFrame) -> DataFrame:
    """Candidates of known nature, counted by features: the features, ``label`` and ``weight``."""
    sure = F.expr(f"""
        CASE WHEN x.kind = 'ip' THEN 1
             WHEN x.kind = 'card' THEN CASE WHEN x.value RLIKE '{CARD_GROUPS}' THEN 1
                                            WHEN x.value RLIKE '{SHORT_GROUP}' THEN 0 END
             WHEN x.before RLIKE '{CREDENTIAL}' OR x.value RLIKE '^AKIA[A-Z0-9]{{16}}$' THEN 1
             WHEN x.value RLIKE '^[0-9]+$' THEN 0 END""")
    rows = (candidates.select(F.explode("_matched").alias("m")).select("m.x", F.expr("int(m.valid)").alias("label"))
            .unionByName(candidates.select(F.explode("_proposed").alias("x")).filter("x.kind IN ('secret', 'card', 'ip')")
                         .select("x", sure.alias("label")).filter("label IS NOT NULL")))
    return (rows.select(*[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()], "label")
            .groupBy(*FEATURES, "label").agg(F.count("*").cast("double").alias("weight")))


def tree_sql(lines: Iterator[str]) -> str:
    """One printed tree as a nested SQL condition over the features."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return line.removeprefix("Predict:").strip()
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    smaller = tree_sql(lines)
    next(lines)
    return f"IF({[*FEATURES.values()][int(feature)]} <= {limit}, {smaller}, {tree_sql(lines)})"


def probability_sql(model: GBTClassificationModel) -> str:
    """The probability that a candidate ``x`` is personal, as an SQL expression."""
    trees = [f"{weight} * {tree_sql(iter(tree.toDebugString.splitlines()[1:]))}"
             for weight, tree in zip(model.treeWeights, model.trees)]
    return f"(1 / (1 + exp(-2D * ({' + '.join(trees)}))))"


def learn_selection(candidates: DataFrame, trees: int = TREES, min_precision: float = MIN_PRECISION) -> str:
    """An SQL condition that selects further candidates ``x``; ``false`` when there is nothing to learn from."""
    counted = certain_candidates(candidates).coalesce(1).cache()
    try:
        if counted.select("label").distinct().count() < 2:
            return "false"
        data = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(counted)
        model = GBTClassifier(maxIter=trees, maxDepth=DEPTH, weightCol="weight", seed=7).fit(data)
        p = F.round(F.get(vector_to_array("probability"), F.lit(1)), 6)
        steps = model.transform(data).groupBy("kind", p.alias("p")).agg(
            F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("total")).collect()
    finally:
        counted.unpersist()
    conditions = []
    for number in sorted({row.kind for row in steps}):
        good = total = 0.0
        limit = None
        for row in sorted((r for r in steps if r.kind == number), key=lambda r: -r.p):
            good, total = good + row.good, total + row.total
            if good >= min_precision * total:
                limit = row.p
        if limit is not None:
            conditions.append(f"(x.kind = '{KINDS[int(number) - 1]}' AND "
                              f"{probability_sql(model)} >= {max(limit, 0.5)} - 1e-6)")
    return " OR ".join(conditions) or "false"


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_base`` and ``_spans`` to each row: arrays of ``(start, place, end, kind)`` in text order.

    ``_spans`` holds the base spans and the selected candidates that overlap
    none of them.  Null and empty texts get empty arrays.
    """
    found = with_candidates(docs, text_col)
    selected = learn_selection(found)
    ordered = ("array_sort(transform({}, x -> named_struct('start', x.start, 'place', "
               f"int(array_position(array({', '.join(map(repr, KINDS))}), x.kind)), 'end', x.end, 'kind', x.kind)))")
    found = found.withColumn("_base", F.expr(ordered.format("transform(filter(_matched, m -> m.valid), m -> m.x)")))
    added = (f"filter(_proposed, x -> NOT exists(_base, b -> b.start < x.end AND x.start < b.end) AND ({selected}))")
    return (found.withColumn("_added", F.expr(ordered.format(added)))
            .withColumn("_spans", F.array_distinct(F.array_sort(F.concat("_base", "_added"))))
            .drop("_matched", "_proposed", "_added", "_text"))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the number of base spans of each kind, and ``base`` and ``spans`` as ``kind:start:end`` lists.

    One row for every row in; other columns are ignored.
    """
    found = with_spans(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    counts = [F.expr(f"CAST(size(filter(_base, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}")
              for kind in BASE_KINDS]
    return found.select("doc_id", *counts, _listed("_base").alias("base"), _listed("_spans").alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in capitals, ``[EMAIL]``; overlapping spans by the first one's.

    All columns stay; null texts stay null.
    """
    pieces = ("IF(x.start < at, array(), array(substring(text, at + 1, x.start - at), concat('[', upper(x.kind), ']')))")
    redacted = F.expr(f"""concat(array_join(flatten({with_places("_spans", "greatest(at, x.end)", pieces)}), ''),
                          substring(text, array_max(_spans.end) + 1))""")
    found = with_spans(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    changed = F.when(F.size("_spans") > 0, redacted).otherwise(F.col("text"))
    return found.withColumn("redacted", changed).select(
        *[F.col("redacted").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table, with a digest of the base spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *[f"n_{kind}" for kind in BASE_KINDS],
                        F.sha2("base", 256).alias("base_sha256"), "spans")
