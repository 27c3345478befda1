SELECT l.id_area_natural AS transaction_area,
       coalesce(employee.id_area_natural, '-1') AS employee_area, l.codigo_iso,
       transaction_area = employee_area AS same_area, count(*) AS n_transactions,
       count(DISTINCT l.id_funcionario_natural) AS n_employees,
       sum(revenue) AS receita, sum(expense) AS despesa
FROM live_entries l JOIN described_entries USING (id_transacao_natural)
GROUP BY 1, 2, 3
