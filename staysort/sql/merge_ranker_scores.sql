SELECT DISTINCT ON (model_version, srch_id, prop_id) model_version, srch_id, prop_id, score, scored_at
FROM ranker_scores ORDER BY model_version, srch_id, prop_id, scored_at DESC
