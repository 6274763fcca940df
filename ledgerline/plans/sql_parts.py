"""DuckDB reference SQL shared by several jobs' reference queries.

Each job that has a reference query keeps it beside its code as a constant
named for what it computes; these are the common table expressions they use.
Tables are the input tables registered as views under their own names.
"""

# Transaction feed rows with parsed time and amount, and the first failing check.
TRANSACTION_CHECKS_SQL = r"""
tx_parsed AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS p_date,
    CASE WHEN regexp_full_match(replace(amount, ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(regexp_extract(replace(amount, ',', '.'),
              '^(-?[0-9]+(\.[0-9]{1,3})?)', 1) AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END AS p_amt
  FROM transaction_feed f
),
tx_checked AS (
  SELECT *,
    CASE WHEN transaction_id IS NULL OR trim(transaction_id) = '' THEN 'missing_id'
         WHEN p_date IS NULL THEN 'bad_date'
         WHEN p_amt IS NULL THEN 'bad_amount'
         WHEN card_num IS NULL OR trim(card_num) = '' THEN 'missing_card' END AS reason
  FROM tx_parsed
)"""

# The transaction fact: valid rows typed, one per trans_id (smallest file, then smallest row).
TRANSACTION_FACT_SQL = TRANSACTION_CHECKS_SQL + r""",
tx_clean AS (
  SELECT transaction_id AS trans_id, p_date AS trans_date, p_amt AS amt,
         replace(card_num, ' ', '') AS card_num,
         CASE WHEN trim(oper_type) <> '' THEN oper_type END AS oper_type,
         CASE WHEN trim(oper_result) <> '' THEN oper_result END AS oper_result,
         CASE WHEN trim(terminal) <> '' THEN terminal END AS terminal,
         file_name
  FROM tx_checked WHERE reason IS NULL
),
tx_fact AS (
  SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_name, trans_date NULLS FIRST,
              amt NULLS FIRST, card_num NULLS FIRST, oper_type NULLS FIRST, oper_result NULLS FIRST,
              terminal NULLS FIRST) AS rn
    FROM tx_clean) WHERE rn = 1
)"""

# Passport feed rows with the parsed entry date and the first failing check.
PASSPORT_CHECKS_SQL = r"""
pp_trimmed AS (SELECT f.*, trim(entry_date) AS t FROM passport_feed f),
pp_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS TIMESTAMP)
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(t, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(t, '%d.%m.%Y')
         WHEN regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS HUGEINT) <= 2958465
              THEN CAST(DATE '1899-12-30' + TRY_CAST(t AS INTEGER) AS TIMESTAMP) END AS p_entry
  FROM pp_trimmed
),
pp_checked AS (
  SELECT *,
    CASE WHEN p_entry IS NULL THEN 'bad_date'
         WHEN passport IS NULL OR trim(passport) = '' THEN 'missing_passport' END AS reason
  FROM pp_parsed
),
blacklist AS (
  SELECT passport AS passport_num, min(p_entry) AS entry_dt FROM pp_checked WHERE reason IS NULL GROUP BY passport
)"""


def profile_sql(cards: str = "card_history", accounts: str = "account_history",
                clients: str = "client_history", at: str = "2024-03-04 15:33:00") -> str:
    """Versions live at ``at`` in the three histories and the card-holder profile built from them."""
    t = f"TIMESTAMP '{at}'"
    return f"""
live_cards AS (SELECT card_num, account_num FROM {cards} WHERE deleted_flg = 'N'
  AND effective_from <= {t} AND {t} <= effective_to),
live_accounts AS (SELECT account_num, valid_to AS account_valid_to, client AS client_id FROM {accounts}
  WHERE deleted_flg = 'N' AND effective_from <= {t} AND {t} <= effective_to),
live_clients AS (SELECT client_id, passport_num, passport_valid_to, phone,
  coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' ' || coalesce(patronymic, '') AS fio
  FROM {clients} WHERE deleted_flg = 'N' AND effective_from <= {t} AND {t} <= effective_to),
profile AS (
  SELECT c.card_num, c.account_num, a.account_valid_to, a.client_id, k.passport_num, k.passport_valid_to,
         k.phone, k.fio
  FROM live_cards c JOIN live_accounts a ON c.account_num = a.account_num
  JOIN live_clients k ON a.client_id = k.client_id
)"""


# The profile at the run time 2024-03-04 15:33:00 over the stored histories.
PROFILE_AT_RUN_SQL = profile_sql()
