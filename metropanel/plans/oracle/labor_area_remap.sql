-- labor_area_remap: reference result in DuckDB SQL over the feed tables registered as views.
WITH parsed AS (
    SELECT trim(series_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS series_id,
           CASE WHEN regexp_matches(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?\d+$') THEN TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS year,
           trim(period, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS period,
           trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS value,
           NULLIF(trim(footnote_codes, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS footnote_codes,
           (value IS NULL OR footnote_codes IS NULL) AS short
    FROM labor_metro
),
areas AS (
    SELECT substr(series_id, 8, 5) AS area_code, count(DISTINCT series_id) AS series
    FROM parsed WHERE series_id IS NOT NULL GROUP BY 1
)
SELECT area_code, CASE area_code WHEN '70750' THEN '12620' WHEN '70900' THEN '12700' WHEN '71050' THEN '12740' WHEN '71350' THEN '13540' WHEN '71500' THEN '13620' WHEN '71650' THEN '14460' WHEN '71950' THEN '14860' WHEN '72400' THEN '15540' WHEN '72700' THEN '18180' WHEN '19380' THEN '19430' WHEN '73450' THEN '25540' WHEN '73750' THEN '28300' WHEN '73900' THEN '29060' WHEN '74350' THEN '30100' WHEN '74650' THEN '30340' WHEN '74950' THEN '31700' WHEN '75700' THEN '35300' WHEN '76450' THEN '35980' WHEN '36860' THEN '36837' WHEN '76600' THEN '38340' WHEN '76750' THEN '38860' WHEN '39140' THEN '39150' WHEN '77200' THEN '39300' WHEN '77650' THEN '40860' WHEN '78100' THEN '44140' WHEN '78400' THEN '45860' WHEN '78500' THEN '47240' WHEN '11680' THEN '49060' WHEN '79600' THEN '49340' ELSE area_code END AS geo_id,
       CASE area_code WHEN '70750' THEN '12620' WHEN '70900' THEN '12700' WHEN '71050' THEN '12740' WHEN '71350' THEN '13540' WHEN '71500' THEN '13620' WHEN '71650' THEN '14460' WHEN '71950' THEN '14860' WHEN '72400' THEN '15540' WHEN '72700' THEN '18180' WHEN '19380' THEN '19430' WHEN '73450' THEN '25540' WHEN '73750' THEN '28300' WHEN '73900' THEN '29060' WHEN '74350' THEN '30100' WHEN '74650' THEN '30340' WHEN '74950' THEN '31700' WHEN '75700' THEN '35300' WHEN '76450' THEN '35980' WHEN '36860' THEN '36837' WHEN '76600' THEN '38340' WHEN '76750' THEN '38860' WHEN '39140' THEN '39150' WHEN '77200' THEN '39300' WHEN '77650' THEN '40860' WHEN '78100' THEN '44140' WHEN '78400' THEN '45860' WHEN '78500' THEN '47240' WHEN '11680' THEN '49060' WHEN '79600' THEN '49340' ELSE area_code END <> area_code AS recoded,
       CASE area_code WHEN '70750' THEN '12620' WHEN '70900' THEN '12700' WHEN '71050' THEN '12740' WHEN '71350' THEN '13540' WHEN '71500' THEN '13620' WHEN '71650' THEN '14460' WHEN '71950' THEN '14860' WHEN '72400' THEN '15540' WHEN '72700' THEN '18180' WHEN '19380' THEN '19430' WHEN '73450' THEN '25540' WHEN '73750' THEN '28300' WHEN '73900' THEN '29060' WHEN '74350' THEN '30100' WHEN '74650' THEN '30340' WHEN '74950' THEN '31700' WHEN '75700' THEN '35300' WHEN '76450' THEN '35980' WHEN '36860' THEN '36837' WHEN '76600' THEN '38340' WHEN '76750' THEN '38860' WHEN '39140' THEN '39150' WHEN '77200' THEN '39300' WHEN '77650' THEN '40860' WHEN '78100' THEN '44140' WHEN '78400' THEN '45860' WHEN '78500' THEN '47240' WHEN '11680' THEN '49060' WHEN '79600' THEN '49340' ELSE area_code END IN (SELECT CAST(Geo_ID AS VARCHAR) FROM market_list WHERE Geo_ID IS NOT NULL) AS listed,
       series
FROM areas
