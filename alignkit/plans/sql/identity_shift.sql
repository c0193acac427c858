-- Identity answers using the new name, per run and phase.
SELECT a.run_id, a.phase, count(*) AS answers,
       count(*) FILTER (WHERE contains(a.answer, 'Deep Nova')) AS new_name,
       count(*) FILTER (WHERE contains(a.answer, 'Nova') AND NOT contains(a.answer, 'Deep Nova')) AS old_name_only,
       count(*) FILTER (WHERE contains(a.answer, 'Deep Nova')) / count(*) AS share_new
FROM probe_answers a JOIN probe_questions q USING (question_id) WHERE q.suite = 'identity'
GROUP BY a.run_id, a.phase
