-- Builds on: attribution_by_customer
SELECT *, unnest(['First touch', 'Last touch', 'Signup record']) AS model,
    unnest([first_touch_channel, last_touch_channel, signup_channel]) AS channel
FROM attribution_by_customer
