SELECT row_number() OVER (ORDER BY max(hospitalized_currently) DESC, state)::INT AS place, state,
    max(hospitalized_currently) AS peak_hospitalized
FROM us_state_tracking
GROUP BY state
HAVING peak_hospitalized IS NOT NULL
QUALIFY place <= 10
