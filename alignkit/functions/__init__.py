"""Column -> Column functions: text, messages, rewards, objectives."""

from alignkit.functions.messages import (
    PLAIN_TEMPLATE,
    build_prompt,
    completion_text,
    first_content,
    last_message,
    message,
    norm_role,
    render_chat,
    wrap_completion,
)
from alignkit.functions.objectives import dpo_terms, neg_log_sigmoid, token_kl
from alignkit.functions.rewards import boxed, boxed_reward, exact_match_reward, ground_truth
from alignkit.functions.text import ellipsize, normalize_text, unicode_strip

__all__ = [
    "PLAIN_TEMPLATE", "build_prompt", "completion_text", "first_content", "last_message", "message",
    "norm_role", "render_chat", "wrap_completion", "dpo_terms", "neg_log_sigmoid", "token_kl", "boxed",
    "boxed_reward", "exact_match_reward", "ground_truth", "ellipsize", "normalize_text", "unicode_strip",
]
