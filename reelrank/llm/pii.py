"""Personal data in texts: fixed patterns, and boosted trees over a wider net of candidates.

The fixed patterns find well-formed e-mail addresses, IP addresses, payment cards and international phone
numbers. People also write these in other ways. Wide patterns propose such spans, overlapping the fixed
ones or not; gradient-boosted trees judge them by format and context; and the score from which a candidate
is taken is set per kind on documents that the trees did not see. The trees learn from the fixed patterns'
own finds, but do not see the marks that those patterns go by (the plus, the check digit), so they know a
phone number by its look. Spelt-out e-mail addresses have trees of their own, which learn from found addresses
with their signs spelt out. All trees become one SQL expression, so a corpus is searched in a single pass of
Spark's own functions, with no shuffle.

Long texts are searched in segments, cut where no pattern can reach across, so the time follows the length of a
text and not the square of its finds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.samples import held_out

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
#: Possessive forms, so that long runs of digits or letters are read once. A local part begins where its run
#: does or where the last find ended.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

#: Wide patterns: an address with a spelt-out sign, and digits in groups.
_SPELT = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[({](?:at|AT|@)[\])}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({](?:dot|DOT|\.)[\])}]) ?[A-Za-z0-9-]{2,63})+"
_GROUPS = r"(?<![0-9A-Za-z])[(]?[0-9][0-9(). -]{6,28}[0-9](?![0-9A-Za-z])"

FEATURES = ("length", "digits", "groups", "longest", "dots", "dashes", "brackets", "blanks", "named", "ends")
#: What tells spelt-out addresses: the signs between the words, as names may be of any length, with or without digits.
SIGNS = ("brackets", "blanks", "ends")
_NAMED = r"(?i)(?:tel|phone|fon|fax|call|mobil|mail|card|karte|carte|tarjeta|visa|\bip\b|address|contact)[^\n]{0,20}$"
#: The precision that a kind's threshold must reach.
PRECISION = 0.98

#: Ways to spell out an address: what stands for its @, and for each dot after that.
SPELLINGS = ((" [at] ", " [dot] "), (" (at) ", " (dot) "), (" {AT} ", " {DOT} "), ("[at]", "[dot]"), ("(at)", "."), (" [at] ", "."), (" (@) ", " . "))
#: Words around the end of a sentence; with a spelt-out @ between the first two they look like an address.
_SENTENCE_END = r"([A-Za-z]+) ([A-Za-z]+\. [A-Za-z]{2,})"

#: A segment: some 4000 characters up to one that no pattern allows, or to a blank between two words.
_SEGMENT = r"""(?s).{4000}.*?(?:[^\x20-\x7E]|[,;:!?"'/=*#&<>|]|[a-z] (?=[a-z]))|.+"""

SPANS = "array<struct<start: bigint, kind: int, stop: bigint>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def segments(text: Column) -> Column:
    """The text cut into parts in which the patterns find the same as in the whole."""
    return F.when(F.length(text) > 4000, F.regexp_extract_all(text, F.lit(_SEGMENT), F.lit(0))).otherwise(F.array(text))


def _located(text: Column, pattern: str) -> Column:
    """All matches with their places: array of (start, stop, found), in characters from 0.

    The places follow from the lengths of the matches and of what lies between them.
    """
    empty = F.array().cast("array<struct<start: bigint, stop: bigint, found: string>>")

    def add(done: Column, m: Column) -> Column:
        start = done["next"] + m["gap"]
        stop = start + F.length(m["found"])
        new = F.struct(start.alias("start"), stop.alias("stop"), m["found"].alias("found"))
        return F.struct(stop.alias("next"), F.concat(done["spans"], F.array(new)).alias("spans"))

    def place(matches: Column) -> Column:
        pair = lambda found, between: F.struct(found.alias("found"), F.length(between).alias("gap"))
        pairs = F.filter(F.zip_with(matches, F.split(text, pattern, -1), pair), lambda m: m["found"].isNotNull())
        start = F.struct(F.lit(0).cast("long").alias("next"), empty.alias("spans"))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(empty)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled (less 9 above 9), divisible by 10."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    part = lambda i: F.when(i % 2 == 1, value(i)).otherwise(value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def _sound(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(_IP)
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def _base_of_kind(text: Column, number: int) -> Column:
    kind = KINDS[number]
    good = F.filter(_located(text, PATTERNS[kind]), lambda m: _sound(kind, m["found"]))
    return F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["stop"].alias("stop")))


def _base_in(segment: Column) -> Column:
    return F.array_sort(F.concat(*(_base_of_kind(segment, n) for n in range(len(KINDS))))).cast(SPANS)


def _joined(parts: Column, spans: str) -> Column:
    """The spans of all segments, (text, spans), with their places in the whole text."""
    after = lambda starts, part: F.concat(starts, F.array(F.element_at(starts, -1) + F.length(part["text"])))
    starts = F.aggregate(parts, F.array(F.lit(0).cast("long")), after)

    def shift(starts: Column) -> Column:
        moved = lambda s, by: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["stop"] + by).alias("stop"))
        return F.flatten(F.transform(parts, lambda part, i: F.transform(part[spans], lambda s: moved(s, F.get(starts, i)))))

    return _let(starts, shift)


def base_spans(text: Column, apart: bool = False) -> Column:
    """Finds of the fixed patterns that hold up, by start and then kind; `apart` leaves out those that overlap an earlier one."""
    first = lambda found: F.filter(found, lambda s: ~F.exists(found, lambda o: (o < s) & (o["stop"] > s["start"])))
    spans = lambda segment: _let(_base_in(segment), first) if apart else _base_in(segment)
    parts = F.transform(segments(text), lambda segment: F.struct(segment.alias("text"), spans(segment).alias("base")))
    return _let(parts, lambda found: _joined(found, "base"))


def candidates(text: Column) -> Column:
    """Spans of the wide patterns with their kind, by format, and the features that the trees see."""

    def describe(m: Column) -> Column:
        found = m["found"]
        count = lambda signs: F.length(F.regexp_replace(found, f"[^{signs}]", "")).cast("double")
        runs = F.split(found, "[^0-9]+")
        before = F.substring(text, F.greatest(m["start"] - 29, F.lit(1)).cast("int"), F.least(m["start"], F.lit(30)).cast("int"))
        digits, dots = count("0-9"), count(".")
        kind = F.when(found.rlike("[A-Za-z]"), 0).when((dots == 3) & found.rlike(r"^[0-9.]+$"), 1).when(digits >= 14, 2).otherwise(3)
        return F.struct(
            m["start"].alias("start"), kind.alias("kind"), m["stop"].alias("stop"), F.length(found).cast("double").alias("length"),
            digits.alias("digits"), F.size(F.array_remove(runs, "")).cast("double").alias("groups"),
            F.array_max(F.transform(runs, F.length)).cast("double").alias("longest"), dots.alias("dots"), count(r"\-").alias("dashes"),
            count("()").alias("brackets"), count(" ").alias("blanks"), before.rlike(_NAMED).cast("double").alias("named"),
            (F.size(F.split(found, r"[0-9A-Za-z]\. ")) - 1).cast("double").alias("ends"),
        )

    return F.transform(F.concat(_located(text, _SPELT), _located(text, _GROUPS)), describe)


Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass
class CandidateTrees:
    """Boosted trees as (weight, tree), a tree being a value or (feature, split, up to it, above it); the
    least score from which a candidate of a kind is taken; and the trees for spelt-out e-mail addresses."""

    trees: list[tuple[float, Tree]]
    thresholds: dict[int, float]
    addresses: list[tuple[float, Tree]] = field(default_factory=list)

    def taken(self, c: Column) -> Column:
        fits = F.lit(False)
        for kind, least in self.thresholds.items():
            fits = fits | ((c["kind"] == kind) & (_score(self.trees if kind else self.addresses, c) >= least))
        return fits


def _value(tree: Tree, c: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, split, low, high = tree
    return F.when(c[FEATURES[feature]] <= split, _value(low, c)).otherwise(_value(high, c))


def _score(trees: list[tuple[float, Tree]], c: Column) -> Column:
    total = F.lit(0.0)
    for weight, tree in trees:
        total = total + _value(tree, c) * weight
    return total


def _tree(node, features: tuple[str, ...]) -> Tree:
    """A node, fitted on these features, as plain values."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    feature = FEATURES.index(features[split.featureIndex()])
    return feature, float(split.threshold()), _tree(node.leftChild(), features), _tree(node.rightChild(), features)


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def _spelt_examples(found: DataFrame) -> DataFrame:
    """Candidates with a spelt-out @ and their label: the first address of each text, spelt out in its place,
    and against it the end of a sentence that reads like one."""
    text, first = F.col("text"), F.get(F.filter("base", lambda b: b["kind"] == 0), F.lit(0))
    known = found.select("apart", "text", first.alias("at")).where(F.col("at").isNotNull())
    start, stop = F.col("at.start").cast("int"), F.col("at.stop").cast("int")
    before = F.substring(text, F.greatest(start - 29, F.lit(1)), F.least(start, F.lit(30)))
    address = F.substring(text, start + 1, stop - start)
    words = [F.regexp_extract(text, _SENTENCE_END, n) for n in (1, 2)]
    parts = known.select("apart", before.alias("before"), F.split(address, "@").alias("address"), F.array(*words).alias("words"))
    made = []
    for at, dot in SPELLINGS:
        spelt = F.concat(F.get("address", F.lit(0)), F.lit(at), F.replace(F.get("address", F.lit(1)), F.lit("."), F.lit(dot)))
        ending = F.concat(F.get("words", F.lit(0)), F.lit(at), F.get("words", F.lit(1)))
        made += [F.struct(F.concat("before", spelt).alias("text"), F.lit(1.0).alias("label")), F.struct(ending.alias("text"), F.lit(0.0).alias("label"))]
    texts = parts.select("apart", F.explode(F.array(*made)).alias("made")).select("apart", "made.*")
    # The example is what ends its text; other candidates before it are not.
    last = F.filter(candidates(F.col("text")), lambda c: (c["kind"] == 0) & (c["stop"] == F.length("text")))
    return texts.select("apart", "label", F.explode(last).alias("c")).select("apart", "label", "c.*")


def _fit(rows: DataFrame, features: tuple[str, ...]) -> tuple[list[tuple[float, Tree]], dict[int, float]]:
    """Trees for labelled candidates, and the threshold of each kind; none if there is only one class."""
    rows, thresholds = rows.persist(), {}
    try:
        training = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.where(~F.col("apart")))
        if training.select("label").distinct().count() < 2:
            return [], {}
        model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1).fit(training)
        trees = [(w, _tree(t._java_obj.rootNode(), features)) for w, t in zip(model.treeWeights, model.trees, strict=True)]
        judged = rows.where("apart").select("kind", "label", _score(trees, F.struct(*FEATURES)).alias("score"))
        tally = judged.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    finally:
        rows.unpersist()
    for kind in range(len(KINDS)):
        right = n = 0
        for r in sorted((r for r in tally if r.kind == kind), key=lambda r: -r.score):
            right, n = right + r.right, n + r.n
            if right >= PRECISION * n:
                thresholds[kind] = r.score
    return trees, thresholds


def fit_candidate_trees(documents: DataFrame) -> CandidateTrees:
    """Learn from the candidates of all documents; with only one class, no candidate is taken.

    Nothing tells whether a spelt-out address in the texts is one, so those are left out of the learning.
    """
    # Segments serve as texts of their own.
    parts = documents.select(held_out().alias("apart"), F.explode(segments(F.col("text"))).alias("text"))
    found = parts.select("apart", "text", _base_in(F.col("text")).alias("base"))
    label = F.exists("base", lambda b: _overlaps(F.col("c"), b) & (b["kind"] == F.col("c.kind"))).cast("double")
    numbers = found.select("apart", "base", F.explode(candidates(F.col("text"))).alias("c")).where("c.kind > 0")
    trees, thresholds = _fit(numbers.select("apart", label.alias("label"), "c.*"), FEATURES)
    addresses, least = _fit(_spelt_examples(found), SIGNS)
    return CandidateTrees(trees, thresholds | least, addresses)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def _searched(documents: DataFrame, trees: CandidateTrees) -> DataFrame:
    """`row`, the document, and `parts`, its segments: their text, the fixed patterns' finds (`base`) and these with
    the candidates taken beside them (`spans`)."""

    def search(segment: Column) -> Column:
        def both(base: Column) -> Column:
            apart = lambda c: ~F.exists(base, lambda b: _overlaps(c, b))
            more = F.filter(candidates(segment), lambda c: apart(c) & trees.taken(c))
            plain = F.transform(more, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["stop"].alias("stop")))
            spans = F.array_sort(F.array_union(base, plain.cast(SPANS))) if trees.thresholds else base
            return F.struct(segment.alias("text"), base.alias("base"), spans.alias("spans"))

        return _let(_base_in(segment), both)

    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    return documents.select(row, F.transform(segments(F.coalesce("text", F.lit(""))), search).alias("parts"))


def find_personal_data(documents: DataFrame, trees: CandidateTrees) -> DataFrame:
    """Per document: doc_id, the number of finds of each fixed pattern, base_sha256 and spans.

    `spans` lists kind:start:end of all spans by start and kind, in characters, the end exclusive;
    base_sha256 is the digest of the same list for the fixed patterns alone. A null text is an empty one,
    with no spans. Repeated rows get equal results; other columns are ignored.
    """
    parts = F.col("parts")
    found = _searched(documents.select("doc_id", "text"), trees).select("row.doc_id", _joined(parts, "base").alias("base"), _joined(parts, "spans").alias("spans"))
    count = lambda n: F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long")
    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact(documents: DataFrame, trees: CandidateTrees) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, and n_chars to match.

    All other columns stay as they are, whatever their names.
    """
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))

    def clean(part: Column) -> Column:
        text = part["text"]

        def cut(done: Column, s: Column) -> Column:
            between = F.substring(text, done["next"], (s["start"] + 1).cast("int") - done["next"])
            new = F.struct((s["stop"] + 1).cast("int").alias("next"), F.concat(done["text"], between, F.get(names, s["kind"])).alias("text"))
            longer = F.struct(F.greatest(done["next"], (s["stop"] + 1).cast("int")).alias("next"), done["text"].alias("text"))
            return F.when(s["start"] + 1 >= done["next"], new).otherwise(longer)

        start = F.struct(F.lit(1).alias("next"), F.lit("").alias("text"))
        return F.aggregate(part["spans"], start, cut, lambda done: F.concat(done["text"], F.substring(text, done["next"], F.length(text))))

    found = F.exists("parts", lambda part: F.size(part["spans"]) > 0)
    new = F.when(found, F.array_join(F.transform("parts", clean), "")).otherwise(F.col("row.text"))
    done = _searched(documents, trees).select("row", found.alias("found"), new.alias("new"))
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns} | {"text": F.col("new")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("found"), F.length("new").cast(documents.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return done.select(*(column.alias(name) for name, column in columns.items()))
