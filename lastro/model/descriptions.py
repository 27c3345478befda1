"""Column descriptions for the SQL catalog. A column name has the same meaning in every table."""

_ENTITIES = {
    "area": "department",
    "categoria": "account",
    "parceiro": "supplier or customer",
    "fornecedor": "supplier or customer",
    "funcionario": "employee",
    "moeda": "currency",
    "transacao": "ledger entry",
    "pagamento": "payment",
    "recebimento": "receipt",
    "saldo": "daily balance",
}
_VERSIONED_ENTITIES = ("area", "categoria", "parceiro", "funcionario")

COLUMN_DESCRIPTIONS = {
    **{
        f"{name}_sk": f"Warehouse key of the {label}"
        for name, label in _ENTITIES.items()
    },
    **{
        f"{name}_sk": f"Key of one version of the {_ENTITIES[name]}"
        for name in _VERSIONED_ENTITIES
    },
    **{
        f"id_{name}_raw": f"Id of the {label} as it was sent"
        for name, label in _ENTITIES.items()
    },
    **{
        f"id_{name}_natural": f"The source systems' id of the {label}"
        for name, label in _ENTITIES.items()
    },
    **{f"nome_{name}": f"Name of the {label}" for name, label in _ENTITIES.items()},
    # History and audit
    "vigencia_inicio": "First day on which this version holds",
    "vigencia_fim": "First day on which this version no longer holds; null while it does",
    "is_current": "Whether this is the member's latest version",
    "is_first": "Whether this is the member's earliest version, which also covers the days before",
    "etl_batch_id": "The run that last changed the row",
    "criado_em": "When the row entered the table",
    "atualizado_em": "When the row last changed",
    # Lineage
    "source_system": "The system that sent the data; SISTEMA for rows that the warehouse makes",
    "source_entity": "The table's name in the sending system",
    "ingestion_id": "Id of the delivery; exact copies share it",
    "ingestion_ts": "When the delivery was loaded",
    "row_seq": "Place of the delivery in its load",
    "raw_row_hash": "MD5 fingerprint of the payload",
    "caminho": "The landing file that brought the row",
    "posicao": "Place of the row in its landing file, from 1",
    # Master data
    "codigo_iso": "Three-letter currency code; null, or XXX in the star, if unknown",
    "simbolo": "Currency symbol",
    "pais_referencia": "Country that issues the currency",
    "codigo_area": "Short code of the department",
    "gestor_responsavel": "Manager of the department",
    "email_gestor": "E-mail address of the manager",
    "tipo_categoria": "RECEITA for a revenue account, DESPESA for an expense account",
    "codigo_contabil": "Place in the chart of accounts, as class.group.item",
    "tipo_fornecedor": "CLIENTE for a customer, FORNECEDOR for a supplier",
    "tipo_parceiro": "CLIENTE for a customer, FORNECEDOR for a supplier",
    "cnpj_cpf": "Tax number as it was sent",
    "documento": "Digits of the company or personal tax number",
    "contato": "E-mail, phone and notes as they were sent",
    "contato_email": "E-mail address found in the contact text",
    "contato_telefone": "Phone number found in the contact text",
    "endereco": "Postal address",
    "pais": "Country, read from the address",
    "estado": "State, read from the address",
    "cidade": "City, read from the address",
    "setor_atuacao": "Line of business, from the credit review in force",
    "rating_credito": "Outside credit rating, from the credit review in force",
    "prazo_medio": "Mean days from entry to settlement; kept on the current version",
    "nome": "Name of the employee",
    "cpf": "Personal tax number",
    "cargo": "Job title",
    "departamento": "Code or name of the department as it was sent",
    "salario": "Monthly pay; it never leaves the raw layer",
    "data_admissao": "Day of hiring",
    "data_demissao": "Day of leaving, if notice has been given",
    "status_funcionario": "ATIVO or INATIVO, as of the calendar's last day",
    "tipo_contrato": "CLT (employed), PJ (contractor) or ESTÁGIO (intern)",
    # Transactions and settlements
    "data": "The day that the row is about",
    "data_transacao": "Day of the ledger entry",
    "data_competencia": "Day to which the entry accrues",
    "valor_bruto": "Amount before deductions, in the entry's currency",
    "valor_liquido": "Amount after deductions, in the entry's currency",
    "taxa_cambio": "BRL for one unit of the entry's currency, where one was booked",
    "tipo_transacao": "RECEITA for revenue, DESPESA for an expense",
    "forma_pagamento": "How the entry is to be paid",
    "status_pagamento": "Pago, Pendente or Cancelado, as last reported; it may lag behind the cash",
    "status_contabil": "Lançado (posted), Apurado (assessed) or Fechado (closed)",
    "numero_documento": "Invoice number",
    "moeda": "Currency as it was sent",
    "descricao": "Free text as it was sent",
    "descricao_limpa": "Free text without control characters or runs of space",
    "funcionario_informado": "Employee id that the source named, known or not",
    "moeda_informada": "Currency code that the source named, known or not",
    "data_pagamento": "Day on which the money left",
    "valor_pago": "Amount paid, in the entry's currency",
    "metodo_pagamento": "How the money left",
    "data_recebimento": "Day on which the money came",
    "valor_recebido": "Amount received, in the entry's currency",
    "metodo_recebimento": "How the money came",
    "comprovante": "Voucher of the settlement",
    "transacao_cancelada": "Whether the settled entry is cancelled, which keeps it out of balances",
    "saldo_inicial": "Balance at the start of the day; do not add across days",
    "saldo_final": "Balance at the end of the day; do not add across days",
    "entradas": "Money received on the day",
    "saidas": "Money paid on the day",
    "n_movements": "Number of receipts and payments on the day",
    # Calendar
    "tempo_sk": "Key of the day, which is the number yyyyMMdd",
    "ano": "Year",
    "semestre": "Half of the year, 1 or 2",
    "trimestre": "Quarter, 1 to 4",
    "mes": "Month, 1 to 12",
    "nome_mes": "Portuguese name of the month",
    "dia": "Day of the month",
    "dia_semana": "Weekday, from 1 for Monday to 7 for Sunday",
    "nome_dia_semana": "Portuguese name of the weekday",
    "semana_ano": "ISO week, which around New Year may belong to the neighbouring year",
    "eh_feriado": "Whether the holiday table names the day",
}
