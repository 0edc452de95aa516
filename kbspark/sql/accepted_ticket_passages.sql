-- Accepted tickets: file, ticket id, channel and passage (the part of a gold run that SQL can state).
WITH files AS (
  SELECT file_name AS source_file, content,
    coalesce(json_valid(content) AND regexp_matches(content, '^[ \t\n\r]*\{'), false) AS ok
  FROM ticket_results WHERE ends_with(file_name, '.json')),
env AS (
  SELECT source_file, ok,
    CASE WHEN ok AND json_type(content, '$.custom_id') = 'VARCHAR' THEN json_extract_string(content, '$.custom_id') END AS custom_id,
    CASE WHEN ok AND json_type(content, '$.canal') = 'VARCHAR' THEN json_extract_string(content, '$.canal') END AS canal,
    CASE WHEN ok AND json_type(content, '$.response.body.choices[0].message.tool_calls[0].function.arguments') = 'VARCHAR'
         THEN json_extract_string(content, '$.response.body.choices[0].message.tool_calls[0].function.arguments') END AS arguments
  FROM files),
parsed AS (
  SELECT *, coalesce(json_valid(arguments) AND regexp_matches(arguments, '^[ \t\n\r]*\{'), false) AS parsed FROM env),
fields AS (
  SELECT *,
    CASE WHEN parsed THEN json_extract(arguments, '$.pergunta_principal') END AS q,
    CASE WHEN parsed THEN json_extract(arguments, '$.analise_pergunta') END AS a,
    CASE WHEN parsed THEN json_extract(arguments, '$.orientacao_fornecida') END AS g,
    CASE WHEN parsed THEN json_extract(arguments, '$.roteiro_resolucao') END AS r,
    CASE WHEN parsed THEN json_extract(arguments, '$.status_resolucao') END AS s
  FROM parsed),
checked AS (
  SELECT *,
    ok AND arguments IS NOT NULL AND parsed AND q IS NOT NULL AND a IS NOT NULL AND g IS NOT NULL AND r IS NOT NULL AND s IS NOT NULL AS well_formed,
    list_bool_and(list_transform([q, a, g, r, s], lambda v: NOT (
        json_type(v) = 'NULL'
        OR (json_type(v) = 'VARCHAR' AND json_extract_string(v, '$') = '')
        OR v::VARCHAR = 'false'
        OR (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)
        OR (json_type(v) = 'OBJECT' AND len(json_keys(v)) = 0)
        OR (json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND try_cast(v::VARCHAR AS DOUBLE) = 0)))) AS filled
  FROM fields),
assessed AS (
  SELECT *, well_formed AND coalesce(filled, false) AS is_complete,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN NOT coalesce(filled, false) THEN 'incomplete' END AS reason
  FROM checked),
rendered AS (
  SELECT *,
    CASE WHEN is_complete THEN
      'Para resolver dúvidas que se parecam com essa pergunta: '
      || CASE WHEN json_type(q) = 'VARCHAR' THEN json_extract_string(q, '$') ELSE q::VARCHAR END
      || E'\nVocê deve analisar que: '
      || CASE WHEN json_type(a) = 'VARCHAR' THEN json_extract_string(a, '$') ELSE a::VARCHAR END
      || E'\nE nossos atendentes humanos forneceram a seguinte orientação: '
      || CASE WHEN json_type(g) = 'VARCHAR' THEN json_extract_string(g, '$') ELSE g::VARCHAR END
      || E'\nPara resolver ela nós temos esse possível roteiro de Resoulção: '
      || CASE WHEN json_type(r) = 'VARCHAR' THEN json_extract_string(r, '$') ELSE r::VARCHAR END
      || 'E como status da resolução temos: '
      || CASE WHEN json_type(s) = 'VARCHAR' THEN json_extract_string(s, '$') ELSE s::VARCHAR END
    END AS texto
  FROM assessed)
SELECT source_file, custom_id, canal, texto FROM rendered WHERE reason IS NULL
