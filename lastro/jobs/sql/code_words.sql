SELECT column_name, unnest(words) AS word
FROM (VALUES ('tipo_transacao', ['RECEITA', 'DESPESA']),
             ('tipo_categoria', ['RECEITA', 'DESPESA']),
             ('tipo_fornecedor', ['CLIENTE', 'FORNECEDOR']),
             ('tipo_contrato', ['CLT', 'PJ', 'ESTÁGIO']),
             ('status_pagamento', ['Pago', 'Pendente', 'Cancelado']),
             ('status_contabil', ['Lançado', 'Apurado', 'Fechado'])) lists(column_name, words)
