-- The four measures of each segment, numbered from 1, with their colours.
SELECT segment, unnest([1, 2, 3, 4]) AS n,
       unnest(['Time(Light)', 'Time(Dark)', 'Purchase', 'Sales']) AS measure,
       unnest([light, dark, dark, dark]) AS color
FROM (
    VALUES ('The Star Performer', '#5d9cec', '#c5e0ff'), ('High Spender', '#ed5565', '#ffcfd5'),
           ('Loyal Spender', '#ff9b21', '#ffdfb6'), ('Low Spender', '#14404b', '#cfcfcf')
) colors(segment, dark, light)
