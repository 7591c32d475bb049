"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split into a training set and a holdout set. The training set yields a few
candidate sets of cutoffs per stratum. The holdout set gives each candidate an exact binomial upper
bound on its false rejection rate, with a Bonferroni correction across all candidates and strata.
Only candidates whose bound is within the limit are used. This is the "Learn then Test" procedure
(Angelopoulos et al., 2021).
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from billwright.llm.rows import field, pack_rows, map_texts, unpack_rows
from billwright.llm.words import (
    PRESERVE_CASE,
    WHITE_SPACE,
    Words,
    is_repeated,
    shingle_hashes,
)
from billwright.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
)

# Rule name -> (numerator, denominator). A rule rejects a document when this ratio, which is at
# most 1, reaches the rule's cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

_REPEAT_WINDOW = 3
_CUTOFF_STEPS = 1000

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_WORD_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_NON_LETTER_BYTES = bytes(
    b for b in range(128) if chr(b) not in string.ascii_letters + WHITE_SPACE
)


@dataclass(frozen=True)
class RiskConstraint:
    """Limits every stratum's false rejection rate to `max_false_rejection`, with `confidence`.

    The guarantee covers documents that pass the base rules and come from the same distribution as
    the labelled ones. Each value in `prices` is the cost of a false rejection, measured in
    correctly rejected documents, and yields one candidate set of cutoffs.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    holdout_percent: int = 70
    prices: tuple[float, ...] = (2, 10, 100)

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "the false rejection limit and the confidence must be within 0 and 1"
            )


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConstraint = RiskConstraint(),
) -> DataFrame:
    """Select the best cutoffs that satisfy `risk` for each stratum.

    Uses all `labels` (`doc_id`, `quality`). Labels other than 0 and 1 are ignored, and duplicate
    texts count once.

    Returns the `stratum`, its `cutoffs` by rule, the holdout counts `n_good`, `n_false_rejections`
    and `n_caught`, and the `false_rejection_bound`. Strata with too few labels for a guarantee are
    omitted. Null is treated as its own stratum.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    examples = materialize(
        _compute_metrics(docs, stratum)
        .filter("NOT base_failed")
        .select(field("doc_id"), "group", "ratios", xxhash64(field("text")))
        .toDF("doc_id", "group", "ratios", "draw")
        .join(valid_labels, "doc_id")
        .selectExpr("group", "ratios", "draw", "quality = 1 AS good")
        .distinct()
    )
    is_holdout = pmod("draw", lit(100)) < risk.holdout_percent
    candidates = materialize(_proposals(examples.filter(~is_holdout), risk))
    alpha = (1 - risk.confidence) / max(candidates.count(), 1)

    @arrow_udf("double")
    def upper_bound_udf(errors: pa.Array, trials: pa.Array) -> pa.Array:
        pairs = zip(errors.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, alpha) for pair in pairs], pa.float64()
        )

    is_good = col("good")
    is_rejected = size(_failed_rules()) > 0
    gain = col("n_caught") - min(risk.prices) * col("n_false_rejections")
    rank_window = Window.partitionBy("group").orderBy(gain.desc(), desc("price"))
    return materialize(
        examples.filter(is_holdout)
        .join(candidates, "group")
        .groupBy("group", "price")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("n_false_rejections"),
            count_if(~is_good & is_rejected).alias("n_caught"),
        )
        .withColumn(
            "false_rejection_bound", upper_bound_udf("n_false_rejections", "n_good")
        )
        .filter(
            (col("false_rejection_bound") <= risk.max_false_rejection) & (gain >= 0)
        )
        .withColumn("choice", row_number().over(rank_window))
        .filter("choice = 1")
        .join(candidates, ["group", "price"])
        .select("group.stratum", "*")
        .drop("group", "price", "choice")
    )


def apply_quality_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Evaluate each document against the base rules and its stratum's calibrated cutoffs.

    Words are split on ASCII whitespace. Adds the `COUNT_COLUMNS`:

    - `n_words`: words.
    - `word_chars`: code points in words.
    - `n_symbols`: occurrences of the characters #*$%&|<>.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a three-word window that occurs more than once.
    - `n_lines`: non-blank lines.
    - `n_capitals`: occurrences of A-Z.
    - `n_letterless_words`: words made up only of ASCII non-letters.

    Also adds `base_failed` (fewer than 50 words, or more than half of them repeated),
    `failed_rules` (the calibrated rules that failed) and `kept` (true if both checks pass). A null
    text has all counts 0 and fails the base rules. Strata without cutoffs use only the base rules.

    Texts are not truncated. Rows with null or duplicate ids are processed as separate documents.
    Other columns pass through unless an output column has the same name. Empty input returns an
    empty DataFrame.
    """
    cutoffs = cutoffs.select(struct("stratum").alias("group"), "cutoffs")
    metrics = _compute_metrics(docs, stratum).join(cutoffs, "group", "left")
    return unpack_rows(
        metrics.withColumn("failed_rules", _failed_rules()),
        **{name: col(name) for name in (*COUNT_COLUMNS, "base_failed", "failed_rules")},
        kept=~col("base_failed") & (size("failed_rules") == 0),
    )


def binomial_upper_bound(errors: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= errors) equals `alpha`."""
    if errors >= trials:
        return 1.0
    k = np.arange(errors + 1)
    log_binom = np.concatenate([[0], np.cumsum(np.log((trials - k[:-1]) / k[1:]))])
    low, high = errors / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = log_binom + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _compute_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Compute each row's counts and rule `ratios`, with its stratum as the null-safe key `group`."""
    counts = map_texts(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        field("text"),
    )
    ratios = [expr(f"({num}) / greatest({denom}, 1)") for num, denom in RULES.values()]
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        pack_rows(docs)
        .withColumn("counts", counts)
        .select(
            "row", "counts.*", struct(field(stratum).alias("stratum")).alias("group")
        )
        .withColumn("ratios", array(*ratios))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
    )


def _failed_rules() -> Column:
    ratios = col("ratios")
    cutoffs = col("cutoffs")
    return F.filter(lit(list(RULES)), lambda rule, i: ratios[i] >= cutoffs[rule])


def _proposals(examples: DataFrame, risk: RiskConstraint) -> DataFrame:
    """Return the candidate `cutoffs` that maximise each rule's gain, per stratum and price.

    Rules with no positive gain are omitted. Each cutoff is the midpoint between the lowest ratio it
    rejects and the next lower observed ratio.
    """
    descending_window = Window.partitionBy("group", "rule").orderBy(desc("step"))
    lower_bin_end = lead("step", 1, -1).over(descending_window) + 1
    return (
        examples.select(
            "group", "good", explode(map_from_arrays(lit(list(RULES)), "ratios"))
        )
        .groupBy("group", "key", floor(col("value") * _CUTOFF_STEPS))
        .agg(count_if("good"), count_if(~col("good")))
        .toDF("group", "rule", "step", "good", "bad")
        .withColumns(
            {name: F.sum(name).over(descending_window) for name in ("good", "bad")}
        )
        .withColumn("cutoff", (col("step") + lower_bin_end) / (2 * _CUTOFF_STEPS))
        .withColumn("price", explode(lit([float(price) for price in risk.prices])))
        .withColumn("gain", col("bad") - col("price") * col("good"))
        .filter("gain > 0")
        .groupBy("group", "rule", "price")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
        .groupBy("group", "price")
        .agg(map_from_entries(sort_array(collect_list(struct("rule", "cutoff")))))
        .toDF("group", "price", "cutoffs")
    )


def _compute_text_counts(texts: list[bytes]) -> Iterator[dict[str, int]]:
    words = Words(texts)
    text_idx, starts = words.windows(_REPEAT_WINDOW)
    window_hashes = shingle_hashes(words.hashes(), _REPEAT_WINDOW)[
        starts
    ] + text_idx.view(np.uint64)
    repeat_mask = np.zeros(len(words.starts), bool)
    repeat_mask[
        starts[is_repeated(window_hashes), None] + np.arange(_REPEAT_WINDOW)
    ] = True
    repeat_counts = np.diff(np.searchsorted(np.flatnonzero(repeat_mask), words.first))

    for text, n_words, n_repeats in zip(
        texts, words.counts.tolist(), repeat_counts.tolist()
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        yield {
            "n_words": n_words,
            "word_chars": len(text.translate(None, _NON_WORD_BYTES)),
            "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": n_repeats,
            "n_lines": len(lines),
            "n_capitals": len(text) - len(text.translate(None, _CAPITALS)),
            "n_letterless_words": n_words
            - len(text.translate(PRESERVE_CASE, _NON_LETTER_BYTES).split()),
        }
