"""Every runnable job by name, for the command line and for tests.

Each job is a function ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

from alignkit.plans import audits, curation, dpo, evaluation, grpo, inference, math, probes, requests, runs, sft
from alignkit.streaming import groups
from alignkit.streaming import rollouts as streams

JOBS = {
    # online (group-relative) training rollouts
    "score_rollouts": grpo.score_rollouts,
    "pass_at_k": grpo.pass_at_k,
    "majority_vote": grpo.majority_vote,
    "problem_difficulty": grpo.problem_difficulty,
    "informative_groups": grpo.informative_groups,
    "group_reward_histogram": grpo.group_reward_histogram,
    "failure_forms": grpo.failure_forms,
    "length_by_reward": grpo.length_by_reward,
    "reward_trend": grpo.reward_trend,
    "group_advantages": grpo.group_advantages,
    "grpo_objective": grpo.grpo_objective,
    "batch_metrics": grpo.batch_metrics,
    "grpo_step_metrics": grpo.grpo_step_metrics,
    "off_policy_share": grpo.off_policy_share,
    "token_nll": grpo.token_nll,
    "tokens_per_day": grpo.tokens_per_day,
    "completion_length_quantiles": grpo.completion_length_quantiles,
    "heavy_hitter_problems": grpo.heavy_hitter_problems,
    "group_completeness": grpo.group_completeness,
    "wrap_completions": grpo.wrap_completions,
    "late_arrivals": grpo.late_arrivals,
    "pad_batches": grpo.pad_batches,
    "reward_by_source": grpo.reward_by_source,
    "extract_boxed": grpo.extract_boxed,
    "ref_alignment_report": grpo.ref_alignment_report,
    "redelivered_rollouts": grpo.redelivered_rollouts,
    "grpo_training_set": grpo.grpo_training_set,
    "reward_misjudgements": audits.reward_misjudgements,
    "training_coverage": audits.training_coverage,
    "token_shift": audits.token_shift,
    "rewarded_chat_set": curation.rewarded_chat_set,
    "verified_preference_pairs": curation.verified_preference_pairs,
    # math problems
    "next_round_prompts": curation.next_round_prompts,
    "split_counts": math.split_counts,
    "extract_ground_truth": math.extract_ground_truth,
    "suspect_labels": math.suspect_labels,
    "take_first": math.take_first,
    "grpo_prompt_set": math.grpo_prompt_set,
    "preview_prompts": math.preview_prompts,
    "approx_distinct_questions": math.approx_distinct_questions,
    "stratified_eval_sample": math.stratified_eval_sample,
    "eval_contamination": math.eval_contamination,
    # evaluation
    "math_eval_accuracy": evaluation.math_eval_accuracy,
    "eval_flips": evaluation.eval_flips,
    "checkpoint_ratings": evaluation.checkpoint_ratings,
    "strip_responses": evaluation.strip_responses,
    "eval_failure_forms": evaluation.eval_failure_forms,
    "evaluation_records": evaluation.evaluation_records,
    "accuracy_gain_test": evaluation.accuracy_gain_test,
    "gain_breakdown": audits.gain_breakdown,
    # probes
    "identity_shift": probes.identity_shift,
    "probe_before_after": probes.probe_before_after,
    "combine_distinct": probes.combine_distinct,
    "build_probe_prompts": probes.build_probe_prompts,
    "render_chat_template": probes.render_chat_template,
    # preference pairs
    "latest_pair_scores": dpo.latest_pair_scores,
    "dpo_pair_loss": dpo.dpo_pair_loss,
    "dpo_run_metrics": dpo.dpo_run_metrics,
    "pair_score_drift": dpo.pair_score_drift,
    "dpo_training_set": dpo.dpo_training_set,
    "preview_pairs": dpo.preview_pairs,
    "make_preference_pairs": dpo.make_preference_pairs,
    # supervised chat samples
    "read_split": sft.read_split,
    "flatten_messages": sft.flatten_messages,
    "nest_messages": sft.nest_messages,
    "first_turns": sft.first_turns,
    "preview_sft": sft.preview_sft,
    "conversation_stats": sft.conversation_stats,
    "ingest_chat_samples": sft.ingest_chat_samples,
    "sft_training_set": sft.sft_training_set,
    "assign_batches": sft.assign_batches,
    "duplicate_conversations": sft.duplicate_conversations,
    "conversation_clusters": sft.conversation_clusters,
    "near_duplicate_conversations": sft.near_duplicate_conversations,
    "chat_split_leakage": sft.chat_split_leakage,
    "render_plain_chat": sft.render_plain_chat,
    # runs
    "run_lineage": runs.run_lineage,
    "run_report": runs.run_report,
    # generations needed to judge all runs
    "inference_requests": requests.inference_requests,
    "answer_reuse": requests.answer_reuse,
    # tokenizer and reward-function jobs (no model needed)
    "tokenize": inference.tokenize,
    "decode_completions": inference.decode_completions,
    "sft_examples": inference.sft_examples,
    "apply_reward_function": inference.apply_reward_function,
    # streaming
    "reward_windows_stream": streams.reward_windows_stream,
    "reward_stream_by_step": streams.reward_stream_by_step,
    "upsert_rollouts": streams.upsert_rollouts,
    "ready_groups_stream": groups.ready_groups_stream,
}
