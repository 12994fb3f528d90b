SELECT * FROM corporate_actions WHERE ticker IS NOT NULL AND ex_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, action_type ORDER BY announced_at DESC, notice_id DESC) = 1
    AND is_cancelled IS NOT TRUE
