-- Builds on: rfm_segments
SELECT user_id, rfm_segment, campaign_priority,
    [
        'Personal win-back offer', 'Early access at full price', 'Reactivation series',
        'Loyalty reward', 'Prompt for a second purchase', 'Re-engagement offer',
        'One reactivation email', 'Newsletter only'
    ][campaign_priority] AS campaign_action,
    monetary_value, last_order_date,
    row_number() OVER (ORDER BY campaign_priority, monetary_value DESC, user_id) AS contact_order
FROM rfm_segments
