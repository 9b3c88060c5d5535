-- uses: stg_global_epidemiology
SELECT md5(country_name) AS country_sk, country_name, max(s.continent) AS continent,
    ifnull(
        ['Low income', 'Lower-middle', 'Upper-middle', 'High income'][
            1 + max((s.gdp_per_capita >= 4000)::INT + (s.gdp_per_capita >= 13000)::INT
                + (s.gdp_per_capita >= 40000)::INT)
        ],
        'Unknown'
    ) AS income_bucket,
    max(s.population) AS population, max(s.gdp_per_capita) AS gdp_per_capita,
    max(s.median_age) AS median_age,
    min(s.report_date) AS first_reported_date, max(s.report_date) AS last_reported_date,
    count(DISTINCT s.report_date) AS days_with_data,
    max(s.total_cases) AS peak_total_cases, max(s.total_deaths) AS peak_total_deaths,
    max(s.vaccinated_pct) AS peak_vaccinated_pct,
    round(
        peak_total_deaths::HUGEINT * 10000000 // if(peak_total_cases > 0, peak_total_cases, NULL),
        -1
    ) / 1e5 AS case_fatality_rate_pct
FROM stg_global_epidemiology s
GROUP BY country_name
