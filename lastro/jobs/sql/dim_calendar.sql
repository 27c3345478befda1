SELECT * REPLACE (EXISTS (FROM feriados WHERE read_date(data_feriado) = data) AS eh_feriado),
       'SISTEMA' AS source_system
FROM calendar_days
