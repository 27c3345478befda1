SELECT data, strftime(data, '%Y%m%d')::BIGINT AS tempo_sk, year(data)::INT AS ano,
       if(month(data) > 6, 2, 1) AS semestre, quarter(data)::INT AS trimestre,
       month(data)::INT AS mes,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][mes] AS nome_mes,
       day(data)::INT AS dia, isodow(data)::INT AS dia_semana,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
        'Domingo'][dia_semana] AS nome_dia_semana,
       week(data)::INT AS semana_ano,
       false AS eh_feriado
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
                 AS data)
