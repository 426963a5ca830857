"""The load steps written as plain SQL (DuckDB dialect)."""

LOAD_QUEUE_CALLS = """
SELECT DISTINCT q.*, CAST(q.time_start - INTERVAL 3 HOUR AS DATE) AS day
FROM queue_calls q
WHERE q.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM queue_calls) GROUP BY id HAVING count(*) > 1)
"""

LOAD_AGENT_ATTEMPTS = """
SELECT DISTINCT a.*, CAST(a.time_start AS DATE) AS day,
       EXISTS (SELECT 1 FROM queue_calls q WHERE q.call_history_id = a.q_call_history_id) AS known_call
FROM agent_attempts a
WHERE a.id NOT IN (SELECT id FROM (SELECT DISTINCT * FROM agent_attempts) GROUP BY id HAVING count(*) > 1)
"""

LOAD_CALL_LEGS = """
SELECT s.id, s.call_id, s.seq_order, s.action_id, s.start_time, s.end_time,
       si.dn AS src_dn, di.dn AS dst_dn,
       CASE WHEN sp.id IS NULL THEN 'no source participant'
            WHEN dp.id IS NULL THEN 'no destination participant'
            WHEN si.id IS NULL THEN 'no source party'
            WHEN di.id IS NULL THEN 'no destination party'
            WHEN s.end_time IS NULL THEN 'no end time' END AS problem
FROM call_segments s
LEFT JOIN call_participants sp ON sp.id = s.src_part_id
LEFT JOIN party_info si ON si.id = sp.info_id
LEFT JOIN call_participants dp ON dp.id = s.dst_part_id
LEFT JOIN party_info di ON di.id = dp.info_id
"""

LOAD_ACCOUNTS = """
SELECT *, nullif(lower(trim(EMail)), '') AS email_norm,
       CASE WHEN regexp_full_match(trim(RegistrationIP), '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
             AND CAST(split_part(trim(RegistrationIP), '.', 1) AS INTEGER) <= 255
             AND CAST(split_part(trim(RegistrationIP), '.', 2) AS INTEGER) <= 255
             AND CAST(split_part(trim(RegistrationIP), '.', 3) AS INTEGER) <= 255
             AND CAST(split_part(trim(RegistrationIP), '.', 4) AS INTEGER) <= 255
            THEN trim(RegistrationIP) END AS ip,
       coalesce(BirthDate = TIMESTAMP '1970-01-01 00:00:00', true) AS birth_missing
FROM accounts
"""

LOAD_USER_TRANSACTIONS = """
SELECT *, CAST(date_trunc('month', DateCreated) AS DATE) AS month FROM user_transactions
"""

LOAD_FIRST_DEPOSITS = """
SELECT f.userid, f.Date, f.DepositAmount, f.providerid, f.Channel,
       EXISTS (SELECT 1 FROM accounts a WHERE a.ID = f.userid) AS account_known,
       EXISTS (SELECT 1 FROM payment_providers p WHERE p.ProviderID = f.providerid) AS provider_known,
       EXISTS (SELECT 1 FROM deposit_channels c WHERE c.ID = f.Channel) AS channel_known,
       count(*) OVER (PARTITION BY f.userid) AS user_rows
FROM first_deposits f
"""

# Loads of newer rows, one after another, leave the source table itself.
NEWER_TRANSACTIONS = """
SELECT id, UserID, DateCreated, BeforeBalance, Amount, TypeID FROM user_transactions
"""
