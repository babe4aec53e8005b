"""Find credentials in whole texts by known forms and by how random a string is.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal runs.  Other runs of key characters are put to a battery
of tests against the assumption that they are ordinary text in the encoding
their characters suggest:

* chi-squared: symbols are spread evenly over the alphabet, where words favour
  a few letters;
* runs: the string changes between letters in either case and digits far more
  often than names and words do;
* serial correlation: neighbouring symbols of a random string are unrelated,
  so strings with a trend (alphabets, counters, repeats) are left out.

Short strings are random by chance more often than long ones.  The share of
false finds is therefore held down within each length class by itself (the
Benjamini-Hochberg step-up rule, on counts of strings per p-value).  Runs below 20
characters that are written like a plain word or number are taken for text and
only counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortmatch.llm.columns import let, matches
from cohortmatch.session import work_folder

# The first letter is looked at by itself, since it rules out most places in a text.
ASSIGNMENT = r"""(?=[AaPpSsTt])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
KEY_CHARACTER = r"[\w+/=-]"
LONG = 20
RUN = rf"(?<!{KEY_CHARACTER}){KEY_CHARACTER}{{8,}}"
# A digit beside a letter or a capital after a small letter.
MIXED = "(?:[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z])"
# A long run, or a shorter one that is mixed.
CANDIDATE = rf"(?<!{KEY_CHARACTER})(?={KEY_CHARACTER}{{{LONG}}}|{KEY_CHARACTER}*?{MIXED}){KEY_CHARACTER}{{8,}}"
# Length classes below LONG with their least and greatest length.
SHORT_CLASSES = {-3: (8, 9), -2: (10, 14), -1: (15, 19)}
KINDS = ("assign", "access", "hex", "random")

# Alphabets by encoding: the pattern a string must fit, the number of symbols, and the chance that
# two symbols of ordinary text agree (for letters that of European languages, for digits that of numbers).
ENCODINGS = {"decimal": (r"^[0-9]+$", 10, 0.12), "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16, 0.10),
             "lower": (r"^[a-z]+$", 26, 0.07), "base32": (r"^[A-Z2-7=]+$", 32, 0.07), "base64": (r"", 64, 0.06)}
# How often ordinary names and words change between lower case, capitals and digits, per character.
CLASS_CHANGE = 0.08
BINS_PER_DECADE = 2
MOST_DECADES = 30


def _log10_p(value: Column) -> Column:
    """-log10 of the chance that ordinary text looks as random as this string (0: it looks like text)."""

    def test(codes: Column) -> Column:
        n = F.size(codes).cast("double")
        kinds = F.lit(0.0)
        for pattern, symbols, agree in reversed(ENCODINGS.values()):
            here = F.struct(F.lit(float(symbols)).alias("k"), F.lit(agree).alias("agree"))
            kinds = here if pattern == "" else F.when(value.rlike(pattern), here).otherwise(kinds)
        kind = kinds
        # Pairs of equal symbols carry the chi-squared statistic: X2 = k * sum(c * c) / n - n.
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0),
                              lambda total, c: total + F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)))
        klass = F.transform(codes, lambda c: F.when((c >= 48) & (c <= 57), 0).when((c >= 65) & (c <= 90), 1).when((c >= 97) & (c <= 122), 2).otherwise(3))
        # Signs between words, as in long names, are no change of case or to digits.
        changes = let(klass, lambda ks: F.aggregate(F.sequence(F.lit(1), F.size(ks) - 1), F.lit(0.0),
                                                    lambda total, i: total + ((ks[i] != ks[i - 1]) & (ks[i] < 3) & (ks[i - 1] < 3)).cast("double")))
        mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
        spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - mean) * (c - mean))
        drift = F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0),
                            lambda total, i: total + (codes[i] - mean) * (codes[i - 1] - mean))

        def combine(s: Column) -> Column:
            chi = s["k"] * s["squares"] / n - n
            usual = (s["k"] - 1) + (n - 1) * (s["k"] * s["agree"] - 1)
            width = F.sqrt(2 * (s["k"] - 1) + 4 * n * (s["k"] * s["agree"] - 1))
            z = F.greatest((usual - chi) / width, F.lit(0.0))
            uniform = z * z / 2 / F.log(F.lit(10.0))
            # Chernoff's bound on so many changes of character class.
            rate = F.least(s["changes"] / (n - 1), F.lit(0.999))
            runs = F.when(rate > CLASS_CHANGE, (n - 1) * (rate * F.log(rate / CLASS_CHANGE)
                                                          + (1 - rate) * F.log((1 - rate) / (1 - CLASS_CHANGE))) / F.log(F.lit(10.0))).otherwise(0.0)
            related = F.abs(s["drift"]) > 3.5 * s["spread"] / F.sqrt(n)
            # The better of two tests counts half.
            return F.when(related | (s["spread"] == 0), 0.0).otherwise(F.greatest(F.greatest(uniform, runs) - F.log10(F.lit(2.0)), F.lit(0.0)))

        return let(F.struct(kind["k"].alias("k"), kind["agree"].alias("agree"), squares.alias("squares"), changes.alias("changes"),
                            spread.alias("spread"), drift.alias("drift")), combine)

    return let(F.transform(F.split(value, ""), lambda c: F.ascii(c).cast("double")), test)


def known_forms(text: Column) -> Column:
    """Spans of the known forms: leftmost, not overlapping within a kind."""
    assign = F.filter(matches(text, ASSIGNMENT, 2), lambda m: F.length(m["value"]) >= 8)
    return F.sort_array(F.concat(_of_kind(assign, 0), _of_kind(matches(text, ACCESS_KEY), 1), _of_kind(matches(text, HEX_RUN), 2)))


def _of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def measured_runs(text: Column) -> Column:
    """``candidates`` with their places and test results, and how many runs each short length class has.

    All runs are found in one search.  Only texts with a candidate among them are searched again, for its place.
    """

    def tested(m: Column) -> Column:
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        F.floor(F.least(_log10_p(m["value"]), F.lit(MOST_DECADES)) * BINS_PER_DECADE).cast("int").alias("bin"),
                        F.floor(F.log2(F.length(m["value"]) / float(LONG)) * 2).cast("int").alias("size"))

    def of_length(runs: Column, least: int, most: int) -> Column:
        return F.size(F.filter(runs, lambda r: F.length(r).between(least, most)))

    def tests(runs: Column) -> Column:
        searched = F.when(F.exists(runs, lambda r: (F.length(r) >= LONG) | r.rlike(MIXED)), text)
        candidates = let(searched, lambda t: F.transform(matches(t, CANDIDATE), tested))
        return F.struct(candidates.alias("candidates"), *[of_length(runs, a, b).alias(f"runs{-size}") for size, (a, b) in SHORT_CLASSES.items()])

    return let(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), tests)


def scan(docs: DataFrame, false_share: float = 0.01, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with ``known`` spans and ``found``, those of the battery outside them.

    Spans are start, kind (a position in ``KINDS``) and end, in code points, the
    end exclusive.  Null texts are empty; repeated rows each keep a row.
    """

    def outside(text: Column, known: Column) -> Column:
        """The text with blanks in place of the known spans."""
        return F.aggregate(known, text, lambda t, k: F.overlay(t, F.repeat(F.lit(" "), k["end"] - k["start"]), k["start"] + 1, k["end"] - k["start"]))

    def spans(text: Column) -> Column:
        return let(known_forms(text), lambda known: F.struct(known.alias("known"), let(outside(text, known), measured_runs).alias("rest")))

    folder = work_folder(docs.sparkSession, "secret-candidates")
    (docs.select(docs[key].alias("key"), let(F.coalesce(docs[text], F.lit("")), spans).alias("s"))
     .select("key", "s.known", "s.rest.*").write.parquet(folder))
    stored = docs.sparkSession.read.parquet(folder)
    # At most one count per length class and bin, however many strings there are.
    counts = stored.select(F.inline("candidates")).groupBy("size", "bin").count().collect()
    runs = stored.agg(*[F.sum(f"runs{-size}").alias(f"runs{-size}") for size in SHORT_CLASSES]).first()
    least = {}
    for size in {r["size"] for r in counts}:
        by_bin = {r["bin"]: r["count"] for r in counts if r["size"] == size}
        least[size] = _threshold(by_bin, runs[f"runs{-size}"] if size in SHORT_CLASSES else sum(by_bin.values()), false_share)
    passing = F.lit(False)
    found = F.filter("candidates", lambda c: _any([(c["size"] == size) & (c["bin"] >= b) for size, b in sorted(least.items()) if b is not None], passing))
    return stored.select(F.col("key").alias(key), "known", _of_kind(found, 3).alias("found"))


def _any(conditions: list[Column], start: Column) -> Column:
    for condition in conditions:
        start = start | condition
    return start


def _threshold(by_bin: dict[int, int], total: int, false_share: float) -> int | None:
    """The least bin from which on at most ``false_share`` of the strings are expected to be ordinary text, of ``total`` strings."""
    above, least = 0, None
    for b in sorted(by_bin, reverse=True):
        above += by_bin[b]
        if total * 10 ** (-b / BINS_PER_DECADE) <= false_share * above:
            least = b
    return least


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
