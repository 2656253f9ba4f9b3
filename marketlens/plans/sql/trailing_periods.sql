SELECT * FROM (
    VALUES ('day', TIMESTAMP '2024-03-30 08:00:00'), ('week', TIMESTAMP '2024-03-24 08:00:00'),
           ('month', TIMESTAMP '2024-02-29 08:00:00'), ('year', TIMESTAMP '2023-03-31 08:00:00')
) periods (period, since)
