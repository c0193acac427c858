-- Probe prompts rendered with the plain template.
SELECT question_id, array_to_string(list_transform(CASE WHEN length(system_prompt) > 0 THEN [{'role': 'system', 'content': system_prompt}, {'role': 'user', 'content': question}] ELSE [{'role': 'user', 'content': question}] END, lambda m: CASE WHEN m.role = 'system' THEN 'System: ' || coalesce(m.content, '') || chr(10) WHEN m.role = 'user' THEN 'User: ' || coalesce(m.content, '') || chr(10) WHEN m.role = 'assistant' THEN 'Assistant: ' || coalesce(m.content, '') || ' <|endoftext|>' ELSE '' END), '') AS text FROM probe_questions
