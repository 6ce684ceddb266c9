SELECT diagnosis_category, sum(flag)::BIGINT AS readm FROM visits GROUP BY ALL ORDER BY readm DESC
