-- uses: fct_wave_peaks
SELECT continent, peak_year_month, count(*) AS countries,
    countries / sum(countries) OVER (PARTITION BY continent) AS share_of_continent
FROM fct_wave_peaks
GROUP BY continent, peak_year_month
