"""Find personal data by weak supervision, with DataFrame functions only.

Some forms are certain: e-mail and IP addresses, payment cards with a right check digit, and
international phone numbers. Others only look like personal data: a phone number without its
plus sign, an address written out with "at" and "dot", a long number that may be an account, or a
random string that may be a password or an access token. Such candidates are put to a vote of labelers that look at different things:

* a form labeler: does the candidate fit the strict pattern of its kind?
* a gazetteer labeler: does it hold a known top-level domain, dialling form or key format? Is it no book number, date or time stamp?
* a context labeler: do the words before it name the kind ("phone", "mail", "token", ...)? For accounts: do
  they not name another kind of number?

Nobody has labelled the candidates. Expectation-maximisation estimates from the votes alone how
often each labeler says yes to true and to false candidates, and so the probability that a
candidate with given votes is true. These probabilities then train the final classifier, a naive
Bayes model over the span's shape and votes, which decides on the candidates. Certain spans stay
in any case.

Votes and shapes take few values, so the models are fitted on the counts of their combinations,
over all candidates of the corpus.

Defined results: null and empty texts have no spans. Offsets count characters, ends are exclusive.
Spans of different kinds may overlap. Equal rows give equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.common import as_row, read_table

KINDS = ("email", "ip", "card", "phone")
#: Kinds of which no form is certain.
LIKELY_KINDS = ("account", "secret")

# Patterns of certain spans. A run of the leading characters is tried once, from its start or from
# the end of the match before it, and never given back, so that long runs take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "phone": r"\+"}
# Wider patterns: what else might be personal data of the kind.
CANDIDATES = {
    "email": r"(?i)[a-z0-9._%+-]{1,64} ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,63}(?:(?: ?[\[(] ?dot ?[\])] ?|\.)[a-z0-9-]{1,63}){1,4}",
    "phone": r"(?<![0-9+.()-])(?:00[0-9][\x20.-]?[0-9]{2,4}|\([0-9]{2,4}\))[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
    "account": r"(?<![0-9A-Za-z.,+-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20.,-]?[0-9]|[A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,99}[0-9])(?=[0-9_+/-]{0,99}[A-Za-z])[A-Za-z0-9_+/-]{20,200}+(?![A-Za-z0-9_+/-])",
}
CANDIDATE_HINTS = {"email": r"(?i)[\[(] ?at ?[\])]", "phone": r"00[0-9]|\([0-9]", "account": "[0-9][0-9 -]{10}", "secret": "[0-9]"}
# The labelers: strict forms, gazetteers, and words that announce a kind in common languages.
FORM_VOTES = {
    "email": r"(?i)^[a-z0-9][a-z0-9._%+-]* ?[\[(] ?at ?[\])] ?[a-z0-9-]+ ?[\[(.]",
    "phone": r"^(?:[^0-9]*[0-9]){10,15}[^0-9]*$",
    "account": r"^(?:[0-9]{12,19}|(?:[0-9]{4}[\x20-]){2,4}[0-9]{1,4})$",
    "secret": r"(?:[A-Za-z]+[0-9]+){3}",
}
GAZETTEER_VOTES = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "phone": r"^(?:00[1-9]|\([2-9][0-9]{2}\))",
    "account": r"^(?!97[89]|(?:19|20)[0-9]{2}-?[01][0-9]-?[0-3][0-9]|1[0-9]{12}$)",
    "secret": r"^(?:AKIA|ASIA|AIza|eyJ|gh[oprsu]_|sk-|xox[abp]-|[0-9A-Fa-f]{32}$|[0-9A-Fa-f]{40}$|[0-9A-Fa-f]{64}$)",
}
CONTEXT_VOTES = {
    "email": r"(?i)(?:mail|contact|correo|kontakt|courriel)\P{L}*$",
    "phone": r"(?i)(?:phone|tel|call|fax|mobile|cell|telefon|téléphone|teléfono)\P{L}*$",
    "account": r"(?is)^(?!.*(?:isbn|issn|order|serial|version|build|time|date|total|number of)\P{L}*$)",
    "secret": r"(?i)(?:token|secret|passw(?:or)?d|passwort|pwd|key|auth|bearer|credentials?)\P{L}*$",
}
VOTES = ("form", "gazetteer", "context")
#: Characters before a candidate that the context labeler reads.
CONTEXT_CHARS = 24
#: Probability from which the classifier accepts a candidate.
ACCEPTED = 0.9
ROUNDS = 50

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def matches(text: Column, kind: str, pattern: str, hint: str | None) -> Column:
    """All matches of ``pattern`` as structs of kind, start, end and value.

    The text between matches and the matches themselves alternate, so running lengths give the places.
    """
    none = F.array().cast(SPANS)

    def placed(found: Column) -> Column:
        def add(done: Column, piece: Column) -> Column:
            start = done["at"] + F.length(piece["gap"])
            end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["value"].alias("value"))
            return F.struct(end.alias("at"), F.when(piece["value"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span))).alias("spans"))

        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
        return F.when(F.size(found) > 0, F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])).otherwise(none)

    found = F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), placed)[0]
    return F.when(text.rlike(hint), found).otherwise(none) if hint else found


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right: every second digit from the right counts double."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighted = F.transform(numbers, lambda d, at: F.when(at % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(span: Column) -> Column:
    """Whether a match of a certain form holds values that its kind can have."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
            .when(span["kind"] == "card", F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(F.lit(False)))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(F.lit(True)))


def certain_spans(text: Column) -> Column:
    return F.filter(F.concat(*[matches(text, kind, FORMS[kind], HINTS.get(kind)) for kind in KINDS]), valid)


def candidate_spans(text: Column, certain: Column) -> Column:
    """Possible personal data outside the certain spans, with the labelers' votes and its shape as ``features``."""
    found = F.concat(*[matches(text, kind, CANDIDATES[kind], CANDIDATE_HINTS[kind]) for kind in CANDIDATES])
    apart = F.filter(found, lambda c: ~F.exists(certain, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))

    def described(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, begin + 1, span["start"] - begin)
        vote = lambda of, table: F.coalesce(*[F.when(span["kind"] == kind, of.rlike(pattern)) for kind, pattern in table.items()]).cast("int")
        features = F.concat_ws("|", span["kind"], vote(span["value"], FORM_VOTES), vote(span["value"], GAZETTEER_VOTES),
                               vote(before, CONTEXT_VOTES), F.least(F.length(span["value"]) / 8, F.lit(6)).cast("int"))
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), features.alias("features"))

    return F.transform(apart, described)


def estimate_truth(votes: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], float]:
    """Probability that candidates with the given votes are true, from counts of the votes alone.

    Expectation-maximisation with one reliability per labeler and truth value. It starts from
    labelers that are right four times in five; ten imagined candidates keep it near that on little data.
    """
    total = sum(votes.values())
    prior, yes = 0.5, {True: [0.8] * len(VOTES), False: [0.2] * len(VOTES)}
    truth: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for seen in votes:
            weight = {t: (prior if t else 1 - prior) * math.prod(p if v else 1 - p for v, p in zip(seen, yes[t])) for t in yes}
            truth[seen] = weight[True] / (weight[True] + weight[False])
        share = {True: sum(n * truth[v] for v, n in votes.items()), False: sum(n * (1 - truth[v]) for v, n in votes.items())}
        prior = (share[True] + 5) / (total + 10)
        for t, first in ((True, 0.8), (False, 0.2)):
            yes[t] = [(sum(n * (truth[v] if t else 1 - truth[v]) for v, n in votes.items() if v[i]) + 10 * first) / (share[t] + 10) for i in range(len(VOTES))]
    return truth


def train_classifier(described: DataFrame) -> list[str]:
    """The combinations of kind, votes and shape that the final classifier accepts.

    ``described`` has one row per candidate with its ``features``."""
    combinations: dict[str, dict[tuple[int, ...], float]] = {}
    for r in described.groupBy("features").count().collect():
        kind, *values = r["features"].split("|")
        combinations.setdefault(kind, {})[tuple(map(int, values))] = float(r["count"])
    accepted = []
    for kind, counts in combinations.items():
        votes: dict[tuple[int, ...], float] = {}
        for values, n in counts.items():
            votes[values[:-1]] = votes.get(values[:-1], 0) + n
        truth = estimate_truth(votes)
        # Naive Bayes over votes and shape, trained on the estimated truth, with one imagined example per value.
        like = {t: sum(n * (truth[v[:-1]] if t else 1 - truth[v[:-1]]) for v, n in counts.items()) for t in (True, False)}

        def odds(values: tuple[int, ...]) -> float:
            share = lambda t: (1 + like[t]) * math.prod(
                (1 + sum(n * (truth[v[:-1]] if t else 1 - truth[v[:-1]]) for v, n in counts.items() if v[i] == x)) / (2 + like[t]) for i, x in enumerate(values))
            return share(True) / (share(True) + share(False))

        accepted += ["|".join([kind, *map(str, values)]) for values in counts if min(odds(values), truth[values[:-1]]) >= ACCEPTED]
    return accepted


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``certain`` and ``likely`` spans (kind, start, end, value)."""
    found = docs.select(as_row(docs).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("searched"))
    found = found.withColumn("certain", certain_spans(F.col("searched")))
    found = found.select("row", "certain", candidate_spans(F.col("searched"), F.col("certain")).alias("candidates"))
    accepted = train_classifier(found.select(F.explode("candidates").alias("candidate")).select("candidate.features"))
    chosen = F.filter("candidates", lambda c: c["features"].isin(accepted)) if accepted else F.filter("candidates", lambda c: F.lit(False))
    return found.select("row", "certain", F.transform(chosen, lambda c: c.dropFields("features")).alias("likely"))


def digest(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind in the order of ``KINDS`` and ``LIKELY_KINDS``."""
    rank = lambda kind: F.array_position(F.array(*map(F.lit, KINDS + LIKELY_KINDS)), kind)
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s["kind"]).alias("rank"), s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: certain spans by kind, their digest, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counted = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(counted, KINDS), F.sha2(digest(F.col("certain")), 256).alias("base_sha256"),
                        digest(F.concat("certain", "likely")).alias("spans"))
