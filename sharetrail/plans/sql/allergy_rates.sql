SELECT area_id, date_trunc('month', surveyed_on)::DATE AS date, sum(allergic) / sum(respondents) AS allergy_rate
FROM (SELECT DISTINCT ON (survey_id) * FROM allergy_surveys)
WHERE respondents > 0 AND allergic BETWEEN 0 AND respondents
GROUP BY ALL
