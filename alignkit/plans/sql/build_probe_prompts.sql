-- Probe message lists.
SELECT question_id, CASE WHEN length(system_prompt) > 0 THEN [{'role': 'system', 'content': system_prompt}, {'role': 'user', 'content': question}] ELSE [{'role': 'user', 'content': question}] END AS prompt FROM probe_questions
