"""Quality of documents by weak supervision: rules vote, and their votes are weighed.

Each rule looks at one property of a text and votes for it (1), against it (-1)
or abstains (0).  No rule decides alone.  Expectation-maximisation estimates,
without labels, how often each rule votes each way on good and on bad texts;
from that follows the probability that a text is good, given all its votes.

Everything is computed by SQL expressions.  The estimation works on the number
of texts per combination of votes, of which there are ``3 ** len(RULES)`` at
most, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast.llm.tables import materialise, read_columns

# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = ("the of and to in is that it for with "
                  "le la les des un une et que dans pour "
                  "der die das und den von mit ist nicht ein "
                  "el los las una por con para del se en").split()

# Rule: (condition to vote for the text, condition to vote against it).
RULES = {
    "symbols": ("100 * n_symbols <= 2 * n_words", "100 * n_symbols > 10 * n_words"),
    "lines": ("100 * n_dup_lines <= 5 * n_lines", "100 * n_dup_lines > 30 * n_lines"),
    "repeats": ("100 * n_repeat_words <= 15 * n_words", "100 * n_repeat_words > 30 * n_words"),
    "word_length": ("word_chars BETWEEN 3 * n_words AND 9 * n_words",
                    "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    "capitals": ("100 * n_capitals <= 10 * word_chars", "100 * n_capitals > 30 * word_chars"),
    "sentences": ("60 * n_sentences >= n_words AND 3 * n_sentences <= n_words", "150 * n_sentences < n_words"),
    "runs": ("100 * n_runs <= 2 * n_words", "100 * n_runs > 10 * n_words"),
    "function_words": ("n_function_words >= 3", "n_function_words = 0"),
}

WORD = r"[^\\x20\\x09-\\x0D]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of ``docs`` (doc_id, text); a null text counts as empty.

    n_repeat_words is the number of words in three-word windows that occur twice or
    more.  Windows are told apart by a 64-bit hash; sorting (hash, position) brings
    equal ones together, so the work grows with n log n even for long texts.
    """
    words = docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "doc_id", "text", r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '') AS words",
        f"filter(split(text, '\\n'), x -> x RLIKE '{WORD}') AS lines")
    windows = words.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash",
        "size(words) AS n_words", "length(array_join(words, '')) AS word_chars",
        "regexp_count(text, '[#*$%&|<>]') AS n_symbols",
        r"regexp_count(text, '\\p{Lu}') AS n_capitals",
        r"regexp_count(text, '[!-/:-@\\[-`{-~]{2,}') AS n_runs",
        r"regexp_count(text, '[.?!](?=[\\x20\\x09-\\x0D]|$)') AS n_sentences",
        "size(array_intersect(words, array({}))) AS n_function_words".format(
            ", ".join(f"'{w}'" for w in FUNCTION_WORDS)),
        "size(lines) AS n_lines", "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
             (x, i) -> struct(xxhash64(x, get(words, i + 1), get(words, i + 2)) AS hash, i AS at))) AS windows""")
    counts = [c for c in windows.columns if c not in ("doc_id", "text_hash", "windows")]
    repeated = windows.selectExpr("doc_id", "text_hash", *counts, """
        sort_array(transform(filter(windows, (x, i) -> x.hash <=> get(windows, i - 1).hash
                                                     OR x.hash <=> get(windows, i + 1).hash), x -> x.at)) AS at""")
    return repeated.selectExpr("doc_id", "text_hash", *[f"CAST({c} AS long) AS {c}" for c in counts], """
        aggregate(transform(at, (x, i) -> least(3, coalesce(get(at, i + 1) - x, 3))), 0L, (sum, x) -> sum + x)
          AS n_repeat_words""")


def vote(statistics: DataFrame) -> DataFrame:
    """Add the vote of every rule, and base_failed for texts too short or too repetitive to be judged."""
    votes = {f"vote_{name}": F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {against} THEN -1 WHEN {good} THEN 1 ELSE 0 END")
             for name, (good, against) in RULES.items()}
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return statistics.withColumns(votes | {"base_failed": failed})


def fit_accuracies(counts: dict[tuple[int, ...], int], tolerance: float = 1e-6,
                   most_steps: int = 1000) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over the number of texts per combination of votes.

    Returns the share of good texts and, for each rule, P(vote | good) and
    P(vote | bad) by vote.  Starts from the share of favourable votes.  Raises if the
    estimates have not settled after ``most_steps``.
    """
    good = {votes: (sum(votes) / len(votes) + 1) / 2 for votes in counts}
    rules = range(len(next(iter(counts), ())))
    for _ in range(most_steps):
        n_good = sum(n * good[votes] for votes, n in counts.items())
        n_bad = sum(counts.values()) - n_good
        # One text added to each count keeps every rate above zero.
        sums = [{v: [1.0, 1.0] for v in (-1, 0, 1)} for _ in rules]
        for votes, n in counts.items():
            for rule, v in zip(sums, votes):
                rule[v][0] += n * good[votes]
                rule[v][1] += n * (1 - good[votes])
        rates = [{v: (a / (n_good + 3), b / (n_bad + 3)) for v, (a, b) in rule.items()} for rule in sums]
        share = (n_good + 1) / (n_good + n_bad + 2)
        now = {votes: posterior(share, [rule[v] for rule, v in zip(rates, votes)]) for votes in counts}
        if all(abs(now[votes] - good[votes]) < tolerance for votes in counts):
            return share, rates
        good = now
    raise ArithmeticError(f"the accuracies of the rules have not settled after {most_steps} steps")


def posterior(share: float, rates: list[tuple[float, float]]) -> float:
    """Probability of a good text whose votes have these rates among good and bad texts."""
    good, bad = share, 1 - share
    for on_good, on_bad in rates:
        good, bad = good * on_good, bad * on_bad
    return good / (good + bad)


def probability(votes: DataFrame) -> F.Column:
    """Estimate the accuracies of all rules on ``votes``; the probability of a good text as an expression."""
    names = [f"vote_{name}" for name in RULES]
    counts = votes.groupBy(*names).agg(F.count("*").alias("n")).collect()
    share, rates = fit_accuracies({tuple(r)[:-1]: r.n for r in counts})
    odds = F.lit((1 - share) / share)
    for name, rate in zip(names, rates):
        bad_to_good = [F.lit(x) for v, (good, bad) in rate.items() for x in (v, bad / good)]
        odds *= F.create_map(*bad_to_good)[F.col(name)]
    return 1 / (1 + odds)


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text).

    Returns the statistics and votes of each row, probability (of a good text), and
    kept: probability of ``least`` or more, and neither fewer than 50 words nor more
    than half of them in repeated windows.  Null and empty texts are not kept.
    Repeated rows are judged alike; other columns are ignored.
    """
    votes = materialise(vote(text_statistics(docs)), "quality-votes")
    judged = votes.withColumn("probability", probability(votes.where("NOT base_failed")))
    return judged.withColumn("kept", F.expr(f"NOT base_failed AND probability >= {least}"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    kept = judge_quality(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == kept["text_hash"])
    return docs.join(kept, same, "left_semi")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The statistics and the verdict of all documents."""
    judged = judge_quality(read_columns(spark, sf_dir, "documents", "doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "probability")
