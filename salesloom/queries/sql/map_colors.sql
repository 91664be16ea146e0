-- The colours of provinces and cities, numbered from 0.
SELECT unnest(range(16)) AS color_no, unnest([
    '#ed5565', '#006b72', '#ff8000', '#142f4b', '#881e00', '#44b5bc', '#ffbf41', '#0669b4',
    '#cc4d8b', '#00a37b', '#a1b746', '#693e00', '#005700', '#76079c', '#5d9cec', '#6c6da3'
]) AS color
