"""Personal data in texts: exact formats, and weaker hints weighed by labelers.

Mail and IP addresses, payment cards and international phone numbers have
exact formats and are always reported. Other candidates (national phone
numbers, bank accounts, spelled-out mail addresses, names of people) are
judged by three labelers that may abstain: the strictness of their format,
word lists, and words before them. Expectation-maximisation over the votes of
the whole corpus estimates how reliable each labeler is; the resulting
probabilities train the classifier that decides on each candidate.

Votes and features take few values, so the corpus is reduced to counts of
their combinations before any estimate is made.
All steps over documents are built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.spans import BLOCK, SPANS, bound, how_many, listed, located, no_spans
from feedmart.llm.work import stored, table, unused

BASE_KINDS = ("email", "ip", "card", "phone")
WEAK_KINDS = ("national_phone", "identity_number", "bank_account", "spelled_mail", "person")
KINDS = BASE_KINDS + WEAK_KINDS

LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Word lists: frequent given names, mail providers, and words that announce or rule out personal data.
GIVEN_NAMES = ("James John Robert Michael William David Richard Joseph Thomas Daniel Matthew Anthony Steven Andrew "
               "Joshua Kenneth Kevin Brian George Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah "
               "Karen Margaret Sandra Ashley Emily Michelle Hans Peter Wolfgang Klaus Jürgen Dieter Sabine Monika "
               "Petra Ursula Pierre Jacques Philippe Nathalie Isabelle Sylvie Carlos Manuel Antonio Francisco Carmen "
               "Josefa Dolores Pilar").split()
PROVIDERS = "gmail hotmail outlook yahoo icloud proton gmx web orange free".split()
ANNOUNCING = ("phone tel telephone mobile fax call telefon téléphone teléfono mail email contact name passport ssn iban "
              "account konto compte cuenta mr mrs ms dr herr frau monsieur madame señor señora born").split()
OTHER_NUMBERS = "isbn issn version order invoice ticket article page doi part model serial".split()

PERSON = rf"(?<!\p{{L}})(?:{'|'.join(GIVEN_NAMES)})\x20\p{{Lu}}\p{{Ll}}++"
NATIONAL_PHONE = (r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-]"
                  r"[0-9]{4}(?![0-9.-])")
IDENTITY_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def account_of(length: int, countries: str) -> str:
    """Groups of four, the last of which may be shorter."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}(?![A-Za-z0-9])"


#: The country's length tells whether a short word after the number belongs to it; other lengths are candidates too.
BANK_ACCOUNT = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})"
                rf"(?:{'|'.join(account_of(*item) for item in ACCOUNT_LENGTHS.items())}"
                r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))")
SPELLED_MAIL = (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,}+\x20?[(\[]\x20?at\x20?[)\]]\x20?[A-Za-z0-9-]{2,}+"
                r"(?:(?:\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\.)[A-Za-z0-9-]{2,}+)++")

LABELERS = ("format", "words", "context")
#: How often each kind is personal data where no labeler speaks.
EXPECTED = {**dict.fromkeys(BASE_KINDS, 0.95), "national_phone": 0.5, "identity_number": 0.5, "bank_account": 0.8,
            "spelled_mail": 0.5, "person": 0.45}
#: A labeler is right this often at least and at most; before the corpus is seen, it counts as right in 95 of 100 votes.
LEAST_RIGHT, MOST_RIGHT = 0.9, 0.99
ROUNDS = 50
#: Candidates are reported from this probability on.
CERTAIN = 0.8


def base_spans(text: Column) -> Column:
    """Mail and IP addresses, card and phone numbers that pass their own checks."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    gated = lambda gate, spans: F.when(gate, spans).otherwise(no_spans())
    email = gated(text.contains("@"), located(text, EMAIL, "email"))
    numbers = text.rlike("[0-9]")
    ip = F.filter(gated(numbers & text.contains("."), located(text, IP, "ip")),
                  lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
    card = F.filter(gated(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), located(text, CARD, "card")),
                    lambda s: F.length(digits(s)).between(12, 19) & F.call_function("luhn_check", digits(s)))
    phone = F.filter(gated(text.contains("+"), located(text, PHONE, "phone")),
                     lambda s: F.length(digits(s)).between(9, 15))
    return F.concat(email, ip, card, phone)


def valid_account(value: Column) -> Column:
    """Whether the check digits of an international bank account number are right."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 2 ** 30), F.left(plain, F.lit(4))), "")
    # Letters count as two digits, from A = 10 on.
    number = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), lambda rest, c: (
        rest * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97) == 1


def weak_spans(text: Column) -> Column:
    """Candidates that need more evidence than their format."""
    gated = lambda gate, spans: F.when(text.rlike(gate), spans).otherwise(no_spans())
    return F.concat(
        gated(r"[0-9]{3}[\x20.-][0-9]{4}", located(text, NATIONAL_PHONE, "national_phone")),
        gated("[0-9]-[0-9]{2}-[0-9]", located(text, IDENTITY_NUMBER, "identity_number")),
        gated("[A-Z]{2}[0-9]{2}", F.filter(located(text, BANK_ACCOUNT, "bank_account"), lambda s: valid_account(s["value"]))),
        gated(r"[(\[]\x20?at\x20?[)\]]", located(text, SPELLED_MAIL, "spelled_mail")),
        gated("|".join(GIVEN_NAMES), located(text, PERSON, "person")))


def votes(span: Column) -> Column:
    """Each labeler's vote: 1 for personal data, -1 against it, 0 if it abstains."""
    value, before = span["value"], span["before"]
    word = lambda words: rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
    exact = span["kind"].isin(*BASE_KINDS, "identity_number", "bank_account")
    # Every candidate for a person begins with a given name, so that name is no further evidence.
    known = (span["kind"] != "person") & value.rlike(word(GIVEN_NAMES + PROVIDERS))
    last = F.regexp_extract(before, r"(?:[^\s]+\s+){0,3}[^\s]*$", 0)
    return F.struct(
        F.when(exact, 1).otherwise(0).alias("format"), F.when(known, 1).otherwise(0).alias("words"),
        F.when(last.rlike(word(ANNOUNCING)), 1).when(last.rlike(word(OTHER_NUMBERS)), -1).otherwise(0).alias("context"))


def feature(span: Column) -> Column:
    """The kind and the votes, which is all that the classifier sees."""
    v = votes(span)
    return F.concat_ws("|", span["kind"], *(v[name] for name in LABELERS))


def odds(p: float) -> float:
    return log(p / (1 - p))


def logistic(x: float) -> float:
    return 1 / (1 + exp(-max(-30.0, min(30.0, x))))


def reliabilities(counts: dict[str, int]) -> tuple[dict[str, float], list[float]]:
    """Probability of personal data for each combination of kind and votes, by expectation-maximisation.

    Also returns how often each labeler is right. Labelers vote independently
    given the truth, an abstention says nothing, and each is right far more
    often than wrong, so a vote for personal data never speaks against it.
    """
    rows = [(key, kind, tuple(map(int, vote)), n) for key, n in counts.items() for kind, *vote in [key.split("|")]]
    right = [0.95] * len(LABELERS)
    found: dict[str, float] = {}
    for _ in range(ROUNDS):
        found = {key: logistic(odds(EXPECTED[kind]) + sum(v * odds(r) for v, r in zip(vote, right)))
                 for key, kind, vote, _ in rows}
        for i in range(len(LABELERS)):
            spoken = [(n, found[key] if vote[i] > 0 else 1 - found[key]) for key, _, vote, n in rows if vote[i]]
            share_right = (95 + sum(n * p for n, p in spoken)) / (100 + sum(n for n, _ in spoken))
            right[i] = min(MOST_RIGHT, max(LEAST_RIGHT, share_right))
    return found, right


def classifier(counts: dict[str, int]) -> dict[str, float]:
    """Probability of personal data for each combination of kind and votes.

    A logistic model with a term per kind and a weight per labeler, trained on
    the estimated probabilities instead of labels. Weights are never negative.
    """
    soft, right = reliabilities(counts)
    rows = [(key, kind, tuple(map(int, vote)), n) for key, n in counts.items() for kind, *vote in [key.split("|")]]
    base, weight = {kind: odds(p) for kind, p in EXPECTED.items()}, [odds(r) for r in right]
    score = lambda kind, vote: logistic(base[kind] + sum(v * w for v, w in zip(vote, weight)))
    # Every combination counts alike to a degree, so that frequent formats don't drown the rest.
    mass = {key: log(1 + n) for key, _, _, n in rows}
    total = sum(mass.values()) or 1.0
    for _ in range(500):
        errors = [(kind, vote, mass[key] / total * (soft[key] - score(kind, vote))) for key, kind, vote, _ in rows]
        for kind in {kind for kind, _, _ in errors}:
            base[kind] += sum(e for k, _, e in errors if k == kind)
        weight = [max(0.0, w + sum(e * vote[i] for _, vote, e in errors)) for i, w in enumerate(weight)]
    return {key: score(kind, vote) for key, kind, vote, _ in rows}


def train(candidates: DataFrame) -> dict[str, float]:
    """The classifier for ``candidates``, a table with a column ``spans`` of base and weak spans."""
    rows = (candidates.select(F.explode("spans").alias("span")).groupBy(feature(F.col("span")).alias("feature"))
            .agg(F.count(F.lit(1)).alias("n")).collect())
    return classifier({r["feature"]: r["n"] for r in rows})


def accepted(spans: Column, scores: dict[str, float]) -> Column:
    """The base spans, and those others that the classifier is certain of."""
    good = [key for key, p in sorted(scores.items()) if p >= CERTAIN and key.split("|")[0] in WEAK_KINDS]
    return F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS) | feature(s).isin(*good)) if good else \
        F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))


def with_candidates(docs: DataFrame, label: str = "spans") -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn(label, F.concat(base_spans(text), weak_spans(text)).cast(SPANS))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Spans of personal data for every row of ``docs`` (``doc_id``, ``text``).

    NULL and empty texts have none. Spans of different kinds may overlap.
    Repeated rows are reported once each; other columns are ignored.
    """
    rows = stored(with_candidates(docs.select("doc_id", "text")).drop("text"), "personal-data")
    found = rows.select("doc_id", accepted(F.col("spans"), train(rows)).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(how_many(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(listed(base, BASE_KINDS), 256).alias("base_sha256"),
                        listed(F.col("spans"), KINDS).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one.

    Spans are replaced in blocks, each within its own part of the text, so a
    text with many of them is not read again for each.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    state = lambda at, parts: F.struct(at.cast("bigint").alias("at"), parts.cast("array<string>").alias("parts"))
    piece = lambda source, start, size: F.substring(source, (start + 1).cast("int"), size.cast("int"))

    def replaced(done: Column, block: Column) -> Column:
        begin = done["at"]
        reach = F.greatest(begin, F.array_max(F.transform(block, lambda s: -s["end"])))

        def step(source: Column) -> Callable[[Column, Column], Column]:
            return lambda inner, s: F.when(s["start"] < inner["at"], state(F.greatest(inner["at"], -s["end"]), inner["parts"])).otherwise(
                state(-s["end"], F.concat(inner["parts"], F.array(F.concat(
                    piece(source, inner["at"] - begin, s["start"] - inner["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))))))

        return bound(piece(text, begin, reach - begin), lambda source: F.aggregate(
            block, state(begin, F.array()), step(source), lambda inner: state(
                inner["at"], F.concat(done["parts"], F.array(F.array_join(inner["parts"], ""))))))

    blocks = bound(ordered, lambda found: F.transform(
        F.sequence(F.lit(0), ((F.size(found) - 1) / F.lit(BLOCK)).cast("int")),
        lambda i: F.slice(found, i * BLOCK + 1, F.lit(BLOCK))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        blocks, state(F.lit(0), F.array()), replaced, lambda done: F.concat(
            F.array_join(done["parts"], ""), piece(text, done["at"], F.lit(2 ** 31 - 1)))))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars`` follows if there is one.

    NULL and empty texts stay as they are, repeated rows are masked alike, and
    an empty table stays empty. Other columns are kept, whatever their names.
    """
    label = unused(docs, "spans")
    rows = stored(with_candidates(docs, label), "personal-data")
    out = rows.withColumn("text", masked(F.col("text"), accepted(F.col(label), train(rows.select(F.col(label).alias("spans"))))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(table(spark, folder, "documents"))
