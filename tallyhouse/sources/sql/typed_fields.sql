-- The fields that can break a line or message, with the shape and range that they must have.
WITH declared (feed, fields, kind) AS (VALUES
    ('transactions', ['transaction_id', 'created_at'], 'unsigned'),
    ('transactions', ['amount'], 'signed'),
    ('cancellations', ['cancellation_id', 'original_transaction_id'], 'unsigned'),
    ('cancellations', ['refund_amount'], 'signed'),
    ('exchange_rates', ['update_id', 'timestamp'], 'unsigned'),
    ('exchange_rates', ['rate_tgrk_punk', 'rate_tgrk_rub'], 'rate'),
    ('users', ['user_id'], 'unsigned'),
    ('users', ['is_test_user'], 'flag'),
    ('promo_codes', ['promo_code_id', 'max_uses'], 'unsigned'),
    ('promo_codes', ['expiry_date'], 'day'),
    ('topic', ['transaction_id', 'promo_code_id', 'created_at'], 'unsigned'),
    ('topic', ['original_transaction_id', 'update_id', 'timestamp'], 'unsigned'),
    ('topic', ['amount', 'refund_amount'], 'signed'),
    ('topic', ['rate_tgrk_punk', 'rate_tgrk_rub'], 'rate')
), kinds (kind, shape, lowest, highest) AS (VALUES
    ('unsigned', '\d+', 0, 4294967295),
    ('signed', '-?\d+', -2147483648, 2147483647),
    ('rate', '-?\d+(\.\d+)?([eE][+-]?\d+)?', NULL, NULL),
    ('flag', '0|1|true|false', NULL, NULL),
    ('day', '\d{4}-\d\d-\d\d', NULL, NULL)
)
SELECT feed, unnest(fields) AS field, shape, lowest, highest FROM declared JOIN kinds USING (kind)
