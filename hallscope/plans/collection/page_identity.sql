WITH parts AS (
    SELECT
        page_id,
        regexp_extract(
            url, 'https://halldata\.example/(\d{4})-(\d\d?)-(\d\d?)-(.+)-data/', ['y', 'm', 'd', 'slug']
        ) AS address,
        replace(
            replace(
                replace(replace(regexp_extract(html, '(?s)<title>(.*?)</title>', 1), '&lt;', '<'), '&gt;', '>'),
                '&quot;',
                '"'
            ),
            '&amp;',
            '&'
        ) AS title
    FROM saved_pages
)
SELECT
    page_id,
    nullif(address.y, '') || '-' || lpad(address.m, 2, '0') || '-' || lpad(address.d, 2, '0') AS url_date,
    nullif(upper(replace(address.slug, '-', '_')), '') AS url_hall,
    nullif(replace(regexp_extract(title, '\d{4}/\d\d/\d\d'), '/', '-'), '') AS title_date,
    nullif(regexp_extract(title, '\d{4}/\d\d/\d\d (.+?) データまとめ', 1), '') AS title_hall,
    url_date = title_date AS dates_agree
FROM parts
