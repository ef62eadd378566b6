SELECT row_number() OVER (ORDER BY date)::INT AS time_sk, date,
       day(date)::TINYINT AS day, month(date)::TINYINT AS month,
       -- Polish month names, from January.
       ['Styczeń', 'Luty', 'Marzec', 'Kwiecień', 'Maj', 'Czerwiec',
        'Lipiec', 'Sierpień', 'Wrzesień', 'Październik', 'Listopad', 'Grudzień'][month(date)] AS month_name,
       quarter(date)::TINYINT AS quarter, 'Q' || quarter(date) AS quarter_label,
       CASE WHEN month(date) BETWEEN 3 AND 5 THEN 'Wiosna'
            WHEN month(date) BETWEEN 6 AND 8 THEN 'Lato'
            WHEN month(date) BETWEEN 9 AND 11 THEN 'Jesień'
            ELSE 'Zima' END AS season,
       year(date)::SMALLINT AS year
FROM date_spine
