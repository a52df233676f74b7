"""Personal data in texts: fixed rules, and more spans by weak supervision.

Four kinds are looked for: e-mail addresses, IP addresses, card numbers and phone numbers.
The strict pattern of each kind, with its check of digits, always counts.  A wide pattern
proposes further spans, such as phone numbers without a country code or addresses written
with ``(at)``.  Three labelers vote on every span, for, against, or not at all:

* form: whether the span has a usual form and right check digits;
* gazetteer: whether its prefix or ending is in use (domains, calling codes, card issuers);
* context: whether words near it speak of the kind, or of versions, orders and the like.

Expectation-maximisation over the counts of all vote patterns estimates how reliable each
labeler is for each kind, and with that how likely each span is right.  These likelihoods
are the labels of a naive Bayes classifier over votes, shape and neighbouring characters,
which decides on the proposed spans.

Only DataFrame functions are used.  Texts are read once and never shuffled.

Defined cases: a NULL or empty text has no spans; repeated rows are judged alike; rows may
share an id or have none; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.storage import Workspace

KINDS = ("email", "ip", "card", "phone")

# Quantifiers are possessive and starts are guarded, so that long runs of letters or digits
# take linear time; the matches are those of the plain patterns.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole chains of digits, each after at most one space or hyphen.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++\x20?[\[(](?:at|AT)[\])]\x20?{_HOST}++"
             rf"(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?){_HOST}++)++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "phone": r"(?<![0-9A-Za-z+(.-])(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-][0-9]{2,4}){2,4}(?![0-9A-Za-z]|[.-][0-9])",
}

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP_IN_RANGE = rf"^{_PART}(?:\.{_PART}){{3}}$"

#: The usual forms of proposed spans.
FORMS = {
    "email": r"(?i)[\[(]at[\])].*[\[(]dot[\])]",
    "ip": r"^[23]",
    "card": r"(?!)",  # what is proposed has wrong check digits
    "phone": r"^\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}$",
}
#: Top-level domains, address blocks of single hosts, card issuers and calling or area codes.
GAZETTEER = {
    "email": r"(?i)(?:\.|[\[(]dot[\])]\x20?)(?:com|org|net|edu|gov|info|biz|io|dev|eu|us|ca|mx|br|ar|uk|ie|de|at|ch|"
             r"fr|be|nl|es|pt|it|pl|cz|se|no|dk|fi|gr|tr|ru|ua|in|cn|jp|kr|au|nz|za)$",
    "ip": r"^(?!0*(?:0|127|2[3-5][0-9]|22[4-9])\.)(?:[0-9]+\.|[23][0-9A-Fa-f]{3}:)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[04-9]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|"
             r"(?:2[1-689]|3[578]|42|50|59|6[78]|8[05]|9[679])[0-9])|^\(?[02-9]",
}
#: Words near a span that speak for each kind, and words that speak for none.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login|visitor)\b",
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|amex|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp|contact|telefon|anruf|téléphone|teléfono)\b",
}
COUNTER_CUES = (r"(?i)\b(?:version|release|build|isbn|issn|doi|order|invoice|ticket|pages?|section|chapter|serial|"
                r"figure|table|rows?|id|code|item|part)\b")

#: Marks a match in a text; the character itself is no text and is replaced beforehand.
_MARK, _OTHER = "￿", "￾"


def _holds(kind: str, value: Column, digits: Column) -> Column:
    """The check that a match of a strict pattern has to pass."""
    return {"email": lambda: F.lit(True),
            "ip": lambda: value.rlike(IP_IN_RANGE),
            "card": lambda: F.call_function("luhn_check", digits),
            "phone": lambda: F.length(digits).between(9, 15)}[kind]()


def _found(parts: Column, kind: str, strict: bool) -> Column:
    """The matches among ``parts``, which are texts and matches by turns.

    The texts around a match are kept as far as labelers read them.
    """
    def entry(i: Column) -> Column:
        gap, value, after = (F.get(parts, 2 * i + k) for k in range(3))
        digits = F.regexp_replace(value, "[^0-9]", "")
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("n"),
            (_holds(kind, value, digits) if strict else F.lit(False)).alias("base"),
            F.length(gap).alias("gap"), F.length(value).alias("length"), F.length(digits).alias("digits"),
            F.left(value, F.lit(100)).alias("value"),
            F.right(gap, F.lit(40)).alias("before"), F.left(after, F.lit(24)).alias("after"))

    count = F.floor(F.size(parts) / 2).cast("int")
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), entry)).otherwise(F.array())


def _by_kind(choice: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(F.col("kind") == kind, value) for kind, value in choice.items()])


def propose(docs: DataFrame, work: Workspace, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with a row number, their id, and ``found``, all matches of all patterns."""
    body = F.replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(_MARK), F.lit(_OTHER))
    patterns = [(kind, p, True) for kind, p in STRICT.items()] + [(kind, p, False) for kind, p in WIDE.items()]
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), body.alias("body"))
    rows = rows.select("id", *[
        F.split(F.regexp_replace("body", p, f"{_MARK}$0{_MARK}"), _MARK).alias(f"p{i}") for i, (_, p, _) in enumerate(patterns)])
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "id", F.concat(*[
        _found(F.col(f"p{i}"), kind, strict) for i, (kind, _, strict) in enumerate(patterns)]).alias("found"))
    return work.keep(rows, "matches")


def label(texts: DataFrame) -> DataFrame:
    """One row for each span: place, whether the fixed rules hold (``base``), votes and features.

    Proposed spans that touch one of the fixed rules are left out.
    """
    spans = texts.where(F.size("found") > 0).select("row", "id", F.explode("found").alias("s")).select("row", "id", "s.*")
    spans = spans.repartition("row")  # serves all windows below
    order = Window.partitionBy("row", "kind", "strict").orderBy("n")
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(order))
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    # What a strict pattern matches but its check refuses is proposed only for cards.
    spans = spans.where(F.col("base") | (F.col("kind") == "card") | ~F.col("strict") & (
        (F.col("kind") != "phone") | F.col("digits").between(9, 15)))
    up, down = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    spans = spans.withColumns({
        "base_end": F.max(F.when(F.col("base"), F.col("end"))).over(up),
        "base_start": F.min(F.when(F.col("base"), F.col("start"))).over(down)})
    apart = (F.coalesce("base_end", F.lit(0)) <= F.col("start")) & (
        F.coalesce("base_start", F.col("end")) >= F.col("end"))
    near = F.concat_ws(" ", "before", "after")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    says = lambda patterns, c: _by_kind({kind: c.rlike(p) for kind, p in patterns.items()})
    form = F.col("base") | says(FORMS, F.col("value"))
    listed = says(GAZETTEER, F.col("value"))
    side = lambda c: F.when(c == "", "none").when(c.rlike("[A-Za-z0-9]"), "word").when(
        c.rlike(r"\s"), "space").otherwise("other")
    return spans.where(F.col("base") | apart).select(
        "row", "id", "kind", "start", "end", "base",
        F.array(vote(form, ~form), vote(listed, ~listed),
                vote(says(CUES, near), near.rlike(COUNTER_CUES))).alias("votes"),
        F.array(F.least("digits", F.lit(20)).cast("string"), F.array_join(F.array_sort(F.array_distinct(
            F.split(F.regexp_replace("value", r"[^ ().:+-]", ""), ""))), ""),
            side(F.right("before", F.lit(1))), side(F.left("after", F.lit(1)))).alias("shape"))


def reliabilities(spans: DataFrame, rounds: int = 30) -> DataFrame:
    """How likely a span with given ``kind`` and ``votes`` is right (``q``).

    One row for each pattern of votes: at most 27 for each kind.  The labelers are taken to
    vote independently, each with its own chances of every vote on right and on wrong spans.
    """
    patterns = spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
    kinds = patterns.groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("seen"))
    total = lambda array, value: F.aggregate(array, F.lit(0.0), lambda a, x: a + value(x))

    def update(q: Column) -> Column:
        seen = F.zip_with("seen", q, lambda s, p: F.struct(
            s["votes"].alias("votes"), (s["n"] * p).alias("right"), (s["n"] * (1 - p)).alias("wrong")))

        def chance(votes: Column, side: str) -> Column:
            """Chance of a right, or wrong, span with these votes."""
            size = total(seen, lambda s: s[side])
            result = size + 1
            for j in range(3):
                # Before any data, a labeler is somewhat better than chance.
                agrees = votes[j] == (1 if side == "right" else -1)
                same = total(seen, lambda s, j=j: F.when(s["votes"][j] == votes[j], s[side]).otherwise(0.0))
                result = result * (same + F.when(agrees, 2.0).otherwise(1.0)) / (size + 4)
            return result

        def likelihood(s: Column) -> Column:
            right = chance(s["votes"], "right")
            return right / (right + chance(s["votes"], "wrong"))

        return F.transform("seen", likelihood)

    first = F.transform("seen", lambda s: 0.5 + 0.15 * (s["votes"][0] + s["votes"][1] + s["votes"][2]))
    last = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), first, lambda q, _: update(q))
    return kinds.select("kind", F.explode(F.arrays_zip("seen", last.alias("q"))).alias("s")).select(
        "kind", F.col("s.seen.votes").alias("votes"), F.col("s.q").alias("q"))


def _features() -> Column:
    """Names of a span's features, each with its value."""
    named = lambda array, name: F.transform(array, lambda v, i: F.concat_ws(" ", F.lit(name), i, v))
    return F.concat(named("votes", "vote"), named("shape", "shape"))


def train(spans: DataFrame, work: Workspace) -> DataFrame:
    """Log odds of each feature of right spans, as one map for each kind.

    Features take few values, so there are a few hundred rows at most, whatever the input.
    """
    chances = work.keep(reliabilities(spans), "reliabilities")
    counts = spans.groupBy("kind", "votes", "shape").agg(F.count(F.lit(1)).alias("n"))
    soft = counts.join(F.broadcast(chances), ["kind", "votes"]).select(
        "kind", F.explode(F.concat(_features(), F.array(F.lit("all")))).alias("feature"),
        (F.col("n") * F.col("q")).alias("right"), (F.col("n") * (1 - F.col("q"))).alias("wrong"))
    soft = soft.groupBy("kind", "feature").agg(
        (F.sum("right") + 1).alias("right"), (F.sum("wrong") + 1).alias("wrong"))
    odds = F.log(F.col("right") / F.col("wrong"))
    return soft.groupBy("kind").agg(F.map_from_entries(F.collect_list(F.struct("feature", odds))).alias("odds"))


def find(docs: DataFrame, work: Workspace, id_column: str = "doc_id", text: str = "text",
         least: float = 0.5) -> DataFrame:
    """One row for each text: ``id`` and ``spans``, ordered by start, then kind.

    A span has ``start``, ``place`` (its kind's number), ``kind``, ``end`` (in code points, end exclusive)
    and ``base``.  Proposed spans count from a probability of ``least``.
    """
    texts = propose(docs, work, id_column, text)
    spans = work.keep(label(texts), "spans")
    judged = spans.join(F.broadcast(work.keep(train(spans, work), "classifier")), "kind")
    prior = F.col("odds")["all"]
    score = F.aggregate(_features(), prior, lambda a, f: a + F.col("odds")[f] - prior)
    place = _by_kind({kind: F.lit(i) for i, kind in enumerate(KINDS)})
    counted = judged.where(F.col("base") | (1 / (1 + F.exp(-score)) >= least)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "kind", "end", "base"))).alias("spans"))
    empty = F.array().cast(counted.schema["spans"].dataType)
    some = texts.where(F.size("found") > 0).select("row", "id").join(counted, "row", "left")
    return some.select("id", F.coalesce("spans", empty).alias("spans")).unionByName(
        texts.where(F.size("found") == 0).select("id", empty.alias("spans")))
