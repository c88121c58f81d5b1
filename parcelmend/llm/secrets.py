"""Find credentials in texts: known forms by pattern, others by how random they look.

A key that fits no known form still gives itself away: it looks drawn at random from the
alphabet of its encoding, which words, names and paths don't. Each long token is held against
that model by three tests, and those that fail are ordinary text. But short names can pass them, so a
token is reported only if it also changes between cases and digits too often for a name; how often
that is, depends on the share of false reports allowed. A token in one case with signs in it is judged
by its longest part between them: the others are words or prefixes.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmend.llm.common import let, running_sums
from parcelmend.sources.storage import written

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "random")

# Shorter runs of letters and digits can't be told from words.
TOKEN_CHARS = 20
TOKEN = r"[A-Za-z0-9+/_-]{%d,}" % TOKEN_CHARS
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Encodings by what their tokens consist of, narrowest first. All need letters and digits.
ALPHABETS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + LOWER[:6].upper()),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", LOWER.upper() + DIGITS[2:8]),
    (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", DIGITS + LOWER.upper()),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", DIGITS + LOWER),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", LOWER.upper() + LOWER + DIGITS + "+/-_"),
)
# Parts of an alphabet whose use the test for evenness compares.
CELLS = 8
# Random tokens less likely than this are taken for ordinary text.
LEAST_RANDOM = 0.01
KIND_RUN = "[A-Z]+|[a-z]+|[^A-Za-z]+"
# In names, how often one character and the next are of different kinds: around capitals in mixed case,
# else only around numbers. And in mixed case, how often the two aren't both lower-case letters.
MIXED_CASE_CHANGES, ONE_CASE_CHANGES, MIXED_CASE_PAIRS = 0.36, 0.12, 0.45
# P-values are kept as whole tenths of their negative logarithm, up to this one.
LOWEST_LEVEL = 300


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of the leftmost non-overlapping matches, in code points.

    The pieces between the matches and the matches themselves take turns, so adding up their
    lengths gives each position.
    """
    def placed(found: Column, between: Column) -> Column:
        lengths = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda x, gap: F.length(x) + F.length(gap))
        return let(let(lengths, running_sums), lambda ends: F.transform(found, lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x)).alias("start"), F.get(ends, i).alias("end"), x.alias("value"))))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: placed(found, F.split(text, pattern, -1)))).otherwise(none)


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def known_forms(text: Column) -> Column:
    """Spans (start, kind, end) of assignments, access keys and hexadecimal keys, in order."""
    assigned = F.filter(_matches(text, ASSIGN),
                        lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 12)
    # Runs end only where their characters do, so asking for the length up front changes nothing.
    access = _matches(text, ACCESS.replace("+", "{14,}"))
    hexadecimal = _matches(text, HEX.replace("+", "{16,}"))
    return F.sort_array(F.concat(_spans(assigned, "assign"), _spans(access, "access"),
                                 _spans(hexadecimal, "hex")))


def _two_sided(z: Column) -> Column:
    """About the chance that a standard normal value lies farther from 0 than z."""
    return F.exp(-0.717 * F.abs(z) - 0.416 * z * z)


def judged_part(token: Column) -> Column:
    """What of a token is tested: all, or in one case with signs, the longest part between them that
    is long enough for a token and has letters and digits. Null if there is none."""
    parts = F.filter(F.split(token, "[+/_-]"), lambda x: (
        F.length(x) >= TOKEN_CHARS) & x.rlike("[0-9]") & x.rlike("[A-Za-z]"))
    longest = F.array_max(F.transform(parts, lambda x: F.struct(F.length(x).alias("size"), x.alias("part"))))
    return F.when(token.rlike("[+/_-]") & ~(token.rlike("[a-z]") & token.rlike("[A-Z]")), longest["part"]).otherwise(token)


def randomness(token: Column) -> Column:
    """The chance that a token drawn at random from its encoding's alphabet looks so uneven.

    Three tests share it: whether the eight parts of the alphabet are used alike
    (chi-squared), whether characters switch between its halves as often as they should (runs),
    and whether neighbours are related (serial correlation). Null for tokens in no encoding.
    """
    def tests(ranks: Column, letters: int) -> Column:
        n = F.size(ranks).cast("double")

        def total(value) -> Column:
            return F.aggregate(F.transform(ranks, value), F.lit(0.0), lambda a, x: a + x)

        def in_cell(cell: int):
            return lambda rank: (F.floor(rank * CELLS / letters) == cell).cast("double")

        chi = sum((total(in_cell(cell)) - n * size / letters) ** 2 / (n * size / letters)
                  for cell, size in Counter(r * CELLS // letters for r in range(letters)).items())
        # Wilson and Hilferty: the cube root of chi-squared over its degrees is nearly normal.
        off = 2 / (9 * (CELLS - 1))
        uneven = F.greatest((F.pow(chi / (CELLS - 1), F.lit(1 / 3)) - (1 - off)) / off ** 0.5, F.lit(0.0))
        high = lambda r: r * 2 >= letters
        switches = total(lambda r, i: F.coalesce(high(r) != high(F.get(ranks, i + 1)), F.lit(False)).cast("double"))
        runs = (switches - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        centre, spread = (letters - 1) / 2, (letters ** 2 - 1) / 12
        serial = total(lambda r, i: F.coalesce((r - centre) * (F.get(ranks, i + 1) - centre), F.lit(0.0))) / (
            spread * F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(*map(_two_sided, (uneven, runs, serial))))

    def in_encoding(alphabet: str) -> Column:
        characters = F.filter(F.split(token, ""), lambda c: c != "")
        ranks = F.transform(characters, lambda c: F.position(c, F.lit(alphabet)) - 1.0)
        return let(ranks, lambda r: tests(r, len(alphabet)))

    p = F.lit(None).cast("double")
    for form, alphabet in reversed(ALPHABETS):
        p = F.when(token.rlike(form), in_encoding(alphabet)).otherwise(p)
    return p


def name_likeness(token: Column) -> Column:
    """The chance that a name of this length and encoding is as irregular as the token.

    In one case, that is how often letters and other characters take turns; in mixed case, how few
    lower-case letters follow another. Tokens with no more changes than a name has get 1.
    """
    steps = (F.length(token) - 1).cast("double")
    changes = F.regexp_count(token, F.lit(KIND_RUN)) - 1
    lower_pairs = F.length(F.regexp_replace(token, "[^a-z]", "")) - F.regexp_count(token, F.lit("[a-z]+"))

    def beyond(count: Column, usual: float) -> Column:
        return (count - 0.5 - steps * usual) / F.sqrt(steps * usual * (1 - usual))

    mixed_case = token.rlike("[a-z]") & token.rlike("[A-Z]")
    z = F.when(~mixed_case, beyond(changes, ONE_CASE_CHANGES)).when(
        changes > steps * MIXED_CASE_CHANGES, beyond(steps - lower_pairs, MIXED_CASE_PAIRS))
    return F.when(z > 0, _two_sided(z) / 2).otherwise(1.0)


def _reported_levels(tokens: DataFrame, rate: float) -> dict[int, int]:
    """Per length class, the level from which tokens are reported.

    Benjamini and Hochberg's step-up rule on counts per level: at most the share `rate` of the
    reported tokens is expected to be names. Long tokens are easy to tell apart, so each doubling
    of length has a rule of its own. The counts have at most 31 classes of 301 levels.
    """
    counts = tokens.groupBy("size_class", "level").agg(F.count("*").alias("n"))
    from_here = Window.partitionBy("size_class").orderBy(F.desc("level"))
    steps = counts.select(
        "size_class", "level", F.sum("n").over(from_here).alias("reported"),
        F.sum("n").over(Window.partitionBy("size_class")).alias("tested"))
    allowed = F.pow(F.lit(10.0), -F.col("level") / 10) <= rate * F.col("reported") / F.col("tested")
    return {r.size_class: r.level for r in steps.where(allowed).groupBy("size_class").agg(
        F.min("level").alias("level")).collect()}


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 rate: float = 0.05) -> DataFrame:
    """(id, base, added) per document: spans (start, kind, end) by position, end exclusive.

    `base` has the known forms, `added` the random-looking tokens that overlap none of them;
    kind is an index into KINDS. Of the added ones, about the share `rate` may be names. A null text is empty and has none. Every input row gives one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(id_col), known_forms(whole).alias("base"), F.transform(
        F.filter(_matches(whole, TOKEN), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")),
        lambda m: let(judged_part(m["value"]), lambda part: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.length(part).alias("size"),
            randomness(part).alias("random"), name_likeness(part).alias("p")))).alias("tokens"))
    scored = written(found.select(id_col, "base", F.transform(
        F.filter("tokens", lambda t: t["random"].isNotNull()),
        lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"),
            F.floor(F.log2(t["size"])).cast("int").alias("size_class"),
            F.when(t["random"] < LEAST_RANDOM, 0).otherwise(F.least(F.floor(-10 * F.log10(F.greatest(t["p"], F.lit(1e-300)))), F.lit(LOWEST_LEVEL))
            ).cast("int").alias("level"))).alias("tokens")))
    levels = _reported_levels(scored.select(F.inline("tokens")), rate)
    limit = F.lit(LOWEST_LEVEL + 1)
    by_class = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]) if levels else None

    def random_looking(t: Column) -> Column:
        reported_from = F.coalesce(F.get(F.map_values(F.map_filter(
            by_class, lambda k, v: k == t["size_class"])), F.lit(0)), limit) if levels else limit
        free = ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
        return (t["level"] >= reported_from) & free

    return scored.select(id_col, "base", _spans(F.filter("tokens", random_looking), "random").alias("added"))


def _written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and positions of the known forms, and all spans."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.sort_array(F.concat("base", "added"))).alias("spans"))
