WITH cells AS (
    SELECT tabela, ingestion_id, natural_id, source_system, column_name, stored_value
    FROM raw_values
    WHERE tabela IN ('areas', 'categorias_contabeis', 'fornecedores_clientes', 'funcionarios')
      AND column_name NOT IN ('gestor_responsavel', 'email_gestor', 'cnpj_cpf', 'contato',
                              'endereco', 'salario')
    UNION ALL
    SELECT 'moedas', ingestion_id, fold(codigo_iso), source_system,
           unnest(['codigo_iso', 'nome_moeda']), unnest([codigo_iso, nome_moeda])
    FROM moedas
), judged AS (
    SELECT tabela, ingestion_id, natural_id, source_system, c.column_name, count(*) AS n_copies,
           CASE WHEN clean(stored_value) IS NULL THEN 'missing'
                WHEN starts_with(c.column_name, 'tipo_') AND word IS NULL THEN 'domain'
                WHEN c.column_name = 'cpf' AND digits(stored_value) IS NULL THEN 'unreadable'
                WHEN c.column_name = 'data_admissao' AND read_date(stored_value) IS NULL
                    THEN 'unreadable'
                WHEN c.column_name = 'departamento' AND n_candidates != 1 THEN outcome
                WHEN c.column_name = 'codigo_iso' AND length(natural_id) != 3 THEN 'length'
                WHEN c.column_name = 'codigo_iso' AND natural_id = 'XXX' THEN 'reserved'
           END AS problem
    FROM cells c
    LEFT JOIN resolve_departments USING (ingestion_id)
    LEFT JOIN code_words w ON w.column_name = c.column_name AND fold(word) = fold(stored_value)
    GROUP BY ALL
)
SELECT tabela, ingestion_id, natural_id, source_system,
       string_agg(column_name || ':' || problem, ',' ORDER BY column_name) AS reasons, n_copies
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
