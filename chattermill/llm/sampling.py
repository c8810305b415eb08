"""SQL expression builders for random sampling. All randomness is hash-based, so task retries are deterministic."""

_SHUFFLE_ROUNDS = 32
# The tail probability beyond this many standard deviations from the mean is negligible at double precision.
_TAIL_STDDEVS = 9


def uniform(seed: str) -> str:
    """Return SQL for a uniform double in (0, 1). ``seed`` is one or more comma-separated SQL expressions."""
    return f"((shiftrightunsigned(xxhash64({seed}), 12) + 0.5D) / {2**52}D)"


def hypergeometric(total: str, successes: str, draws: str, seed: str) -> str:
    """Return SQL for the number of successes in ``draws`` draws without replacement. ``total`` must be positive.

    A single pass over the possible counts accumulates log-probabilities from the ratio of consecutive terms and
    samples a count with the Gumbel-max trick.
    """
    mean = f"(double({successes}) * {draws} / {total})"
    margin = f"({_TAIL_STDDEVS} * (1 + sqrt({mean} * (1 - {successes} / {total}) * (1 - {draws} / {total}))))"
    lower_bound = (
        f"greatest(0L, {successes} + {draws} - {total}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({successes}, {draws}, ceil({mean} + {margin}))"
    pmf_ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({total} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0D AS odds, struct(double('-inf') AS noisy, 0L AS hits) AS best),
        (pick, k) -> struct(
            pick.odds + ln({pmf_ratio}) AS odds,
            greatest(pick.best, struct(pick.odds - ln(-ln({uniform(f"{seed}, k")})) AS noisy, k AS hits)) AS best),
        pick -> pick.best.hits)"""


def count_sampled_before(position: str, total: str, draws: str, seed: str) -> str:
    """Return SQL counting the items before ``position`` in a random sample of ``draws`` out of ``total`` items.

    The range is bisected repeatedly, and a hypergeometric draw splits the sample between the halves. Rows with the
    same seed see the same sample. If each row evaluates this at both ends of its own interval, the differences form a
    single multivariate hypergeometric draw without any coordination between rows.
    """
    half = "(part.size DIV 2)"
    left_count = hypergeometric(
        "part.size", half, "part.inside", f"{seed}, part.start, part.size"
    )
    return f"""aggregate(
        sequence(1, length(bin({total}))),
        struct(0L AS start, bigint({total}) AS size, bigint({draws}) AS inside, 0L AS passed),
        (part, depth) -> if({position} <= part.start OR {position} >= part.start + part.size, part,
            transform(array({left_count}), early -> if({position} < part.start + {half},
                struct(part.start AS start, {half} AS size, early AS inside, part.passed AS passed),
                struct(
                    part.start + {half} AS start, part.size - {half} AS size,
                    part.inside - early AS inside, part.passed + early AS passed)))[0]),
        part -> part.passed + if({position} > part.start, part.inside, 0L))"""


def permute_index(index: str, size: str, seed: str) -> str:
    """Return SQL mapping ``index`` through a random permutation of 0 to ``size`` - 1 that is never materialized.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """
    partner = f"pmod(pmod(xxhash64({seed}, swap), {size}) - card, {size})"
    return f"""aggregate(
        sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}),
        (card, swap) -> if(xxhash64({seed}, swap, greatest(card, {partner})) < 0, {partner}, card))"""
