"""Training objectives as column arithmetic.

DPO (Rafailov et al. 2023): implicit rewards from summed log-probabilities of
each continuation under the policy and a frozen reference.
GRPO (Shao et al. 2024): clipped importance ratio times the group-relative
advantage, minus a KL penalty to the reference, per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def neg_log_sigmoid(x: Column) -> Column:
    """``-ln(sigmoid(x))`` without overflow: ``max(-x, 0) + log1p(exp(-|x|))``."""
    return F.greatest(-x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def dpo_terms(
    beta: Column, policy_chosen: Column, policy_rejected: Column, ref_chosen: Column, ref_rejected: Column
) -> dict[str, Column]:
    """Implicit rewards, margin, loss and win of a pair from summed log-probabilities."""
    reward_chosen = beta * (policy_chosen - ref_chosen)
    reward_rejected = beta * (policy_rejected - ref_rejected)
    margin = reward_chosen - reward_rejected
    return {
        "reward_chosen": reward_chosen,
        "reward_rejected": reward_rejected,
        "margin": margin,
        "loss": neg_log_sigmoid(margin),
        "win": margin > 0,
    }


def token_kl(logp: Column, logp_ref: Column) -> Column:
    """``exp(r - p) - (r - p) - 1``: the non-negative KL estimator per token."""
    d = logp_ref - logp
    return F.exp(d) - d - F.lit(1.0)


def clipped_token_value(logp: Column, logp_old: Column, advantage: Column, clip: float) -> tuple[Column, Column]:
    """The clipped surrogate term and whether clipping decided it."""
    ratio = F.exp(logp - logp_old)
    unclipped = ratio * advantage
    clipped = F.least(F.greatest(ratio, F.lit(1.0 - clip)), F.lit(1.0 + clip)) * advantage
    value = F.least(unclipped, clipped)
    return value, (clipped < unclipped)


def array_sum(values: Column) -> Column:
    """Sum of a numeric array as double (0.0 for empty); null for a null array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
