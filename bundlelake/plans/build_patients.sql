-- DuckDB SQL stating what build_patients returns over a table bronze_bundles;
-- used to test the job.  Text follows the model's rule (strings as written,
-- integers and booleans as text, other numbers without trailing fractional
-- zeros); upper-casing maps the sharp s to SS as Spark and Java do.
WITH ents AS (
  SELECT source_file, i,
    CASE WHEN json_type(doc, '$.entry[0].fullUrl') = 'VARCHAR'
         THEN json_extract_string(doc, '$.entry[0].fullUrl') END AS patient_id,
    json_extract(doc, '$.entry[' || i || '].resource') AS r
  FROM (
    SELECT source_file, doc, unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS i
    FROM (SELECT source_file, CAST(json_string AS JSON) AS doc FROM bronze_bundles)
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.entry') = 'ARRAY'
  )
), pents AS (
  SELECT source_file, i, patient_id, r,
    CASE json_type(r, '$.identifier') WHEN 'ARRAY' THEN json_extract(r, '$.identifier[*]')
         WHEN 'OBJECT' THEN json_extract(r, '$.identifier.*') END AS ids,
    CASE json_type(r, '$.extension') WHEN 'ARRAY' THEN json_extract(r, '$.extension[*]')
         WHEN 'OBJECT' THEN json_extract(r, '$.extension.*') END AS exts,
    CASE json_type(r, '$.address') WHEN 'ARRAY' THEN json_extract(r, '$.address[*]')
         WHEN 'OBJECT' THEN json_extract(r, '$.address.*') END AS addrs
  FROM ents
  WHERE json_type(r, '$.resourceType') = 'VARCHAR' AND upper(json_extract_string(r, '$.resourceType')) = 'PATIENT'
), contrib AS (
  SELECT * FROM pents WHERE len(ids) > 0 AND len(exts) > 0 AND len(addrs) > 0
), vals AS (
  SELECT patient_id, source_file, i, r, ids, exts, addrs[1] AS a,
    list_transform(ids, lambda x: struct_pack(
      t := CASE WHEN json_type(x, '$.type.text') = 'VARCHAR' THEN json_extract_string(x, '$.type.text') END,
      v := json_extract(x, '$.value'))) AS idv,
    list_transform(exts, lambda x: struct_pack(
      u := CASE WHEN json_type(x, '$.url') = 'VARCHAR' THEN json_extract_string(x, '$.url') END,
      e := x)) AS exv
  FROM contrib
), texts AS (
  SELECT patient_id, source_file, i, r, a, idv, exv FROM vals
), per_entry AS (
  SELECT patient_id, source_file, i, len(idv) AS n_ids,
    list_min(list_transform(list_filter(idv, lambda x: x.t = 'Medical Record Number'), lambda x:
      CASE WHEN json_type(x.v) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(x.v, '$')
           WHEN json_type(x.v) = 'DOUBLE' THEN regexp_replace(json_extract_string(x.v, '$'), '(\.[0-9]*[1-9])0+$|\.0+$', '\1') END)) AS id_mrn,
    list_min(list_transform(list_filter(idv, lambda x: x.t = 'Social Security Number'), lambda x:
      CASE WHEN json_type(x.v) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(x.v, '$')
           WHEN json_type(x.v) = 'DOUBLE' THEN regexp_replace(json_extract_string(x.v, '$'), '(\.[0-9]*[1-9])0+$|\.0+$', '\1') END)) AS id_ssn,
    list_min(list_transform(list_filter(idv, lambda x: x.t = 'Driver''s License'), lambda x:
      CASE WHEN json_type(x.v) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(x.v, '$')
           WHEN json_type(x.v) = 'DOUBLE' THEN regexp_replace(json_extract_string(x.v, '$'), '(\.[0-9]*[1-9])0+$|\.0+$', '\1') END)) AS id_dl,
    list_min(list_transform(list_filter(idv, lambda x: x.t = 'Passport Number'), lambda x:
      CASE WHEN json_type(x.v) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(x.v, '$')
           WHEN json_type(x.v) = 'DOUBLE' THEN regexp_replace(json_extract_string(x.v, '$'), '(\.[0-9]*[1-9])0+$|\.0+$', '\1') END)) AS id_passport,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/us/core/StructureDefinition/us-core-race'),
      lambda x: CASE WHEN json_type(x.e, '$.extension[0].valueCoding.display') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.extension[0].valueCoding.display') END)) AS race,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/us/core/StructureDefinition/us-core-ethnicity'),
      lambda x: CASE WHEN json_type(x.e, '$.extension[0].valueCoding.display') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.extension[0].valueCoding.display') END)) AS ethnicity,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/us/core/StructureDefinition/us-core-birthsex'),
      lambda x: CASE WHEN json_type(x.e, '$.valueCode') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.valueCode') END)) AS birth_sex_code,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/StructureDefinition/birthPlace'),
      lambda x: CASE WHEN json_type(x.e, '$.valueAddress.city') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.valueAddress.city') END)) AS birth_city,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/StructureDefinition/birthPlace'),
      lambda x: CASE WHEN json_type(x.e, '$.valueAddress.state') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.valueAddress.state') END)) AS birth_state,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/StructureDefinition/birthPlace'),
      lambda x: CASE WHEN json_type(x.e, '$.valueAddress.country') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.valueAddress.country') END)) AS birth_country,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://hl7.org/fhir/StructureDefinition/patient-mothersMaidenName'),
      lambda x: CASE WHEN json_type(x.e, '$.valueString') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
                     THEN json_extract_string(x.e, '$.valueString') END)) AS maiden,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://synthetichealth.github.io/synthea/disability-adjusted-life-years'),
      lambda x: CASE WHEN json_type(x.e, '$.valueDecimal') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(x.e, '$.valueDecimal')
                     WHEN json_type(x.e, '$.valueDecimal') = 'DOUBLE'
                     THEN regexp_replace(json_extract_string(x.e, '$.valueDecimal'), '(\.[0-9]*[1-9])0+$|\.0+$', '\1') END)) AS daly,
    list_min(list_transform(list_filter(exv, lambda x: x.u = 'http://synthetichealth.github.io/synthea/quality-adjusted-life-years'),
      lambda x: CASE WHEN json_type(x.e, '$.valueDecimal') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(x.e, '$.valueDecimal')
                     WHEN json_type(x.e, '$.valueDecimal') = 'DOUBLE'
                     THEN regexp_replace(json_extract_string(x.e, '$.valueDecimal'), '(\.[0-9]*[1-9])0+$|\.0+$', '\1') END)) AS qaly,
    CASE WHEN json_type(r, '$.name[0].family') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(r, '$.name[0].family') END AS family,
    CASE WHEN json_type(r, '$.name[0].given[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(r, '$.name[0].given[0]') END AS given,
    CASE WHEN json_type(r, '$.name[0].prefix[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(r, '$.name[0].prefix[0]') END AS prefix,
    CASE WHEN json_type(r, '$.gender') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(r, '$.gender') END AS gender,
    CASE WHEN json_type(r, '$.maritalStatus.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(r, '$.maritalStatus.text') END AS marital,
    CASE WHEN json_type(r, '$.birthDate') = 'VARCHAR' THEN json_extract_string(r, '$.birthDate') END AS birth,
    CASE WHEN json_type(r, '$.multipleBirthBoolean') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(r, '$.multipleBirthBoolean') END AS multiple,
    CASE WHEN json_type(r, '$.deceasedDateTime') = 'VARCHAR' THEN json_extract_string(r, '$.deceasedDateTime') END AS death,
    CASE WHEN json_type(a, '$.line[0]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.line[0]') END AS line1,
    CASE WHEN json_type(a, '$.line[1]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.line[1]') END AS line2,
    CASE WHEN json_type(a, '$.line[2]') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.line[2]') END AS line3,
    CASE WHEN json_type(a, '$.city') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.city') END AS city,
    CASE WHEN json_type(a, '$.state') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.state') END AS state,
    CASE WHEN json_type(a, '$.country') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.country') END AS country,
    CASE WHEN json_type(a, '$.postalCode') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN json_extract_string(a, '$.postalCode') END AS postal,
    coalesce(
      CASE WHEN json_type(a, '$.extension[0].extension[0].url') = 'VARCHAR'
            AND json_extract_string(a, '$.extension[0].extension[0].url') = 'latitude'
           THEN TRY_CAST(json_extract_string(a, '$.extension[0].extension[0].valueDecimal') AS DOUBLE) END,
      CASE WHEN json_type(a, '$.extension[0].extension[1].url') = 'VARCHAR'
            AND json_extract_string(a, '$.extension[0].extension[1].url') = 'latitude'
           THEN TRY_CAST(json_extract_string(a, '$.extension[0].extension[1].valueDecimal') AS DOUBLE) END) AS latitude,
    coalesce(
      CASE WHEN json_type(a, '$.extension[0].extension[0].url') = 'VARCHAR'
            AND json_extract_string(a, '$.extension[0].extension[0].url') = 'longitude'
           THEN TRY_CAST(json_extract_string(a, '$.extension[0].extension[0].valueDecimal') AS DOUBLE) END,
      CASE WHEN json_type(a, '$.extension[0].extension[1].url') = 'VARCHAR'
            AND json_extract_string(a, '$.extension[0].extension[1].url') = 'longitude'
           THEN TRY_CAST(json_extract_string(a, '$.extension[0].extension[1].valueDecimal') AS DOUBLE) END) AS longitude
  FROM texts
), merged AS (
  SELECT patient_id,
    min(id_mrn) AS id_mrn, min(id_ssn) AS id_ssn, min(id_dl) AS id_dl, min(id_passport) AS id_passport,
    min(race) AS race, min(ethnicity) AS ethnicity, min(birth_sex_code) AS birth_sex_code,
    min(birth_city) AS birth_city, min(birth_state) AS birth_state, min(birth_country) AS birth_country,
    min(maiden) AS maiden, min(daly) AS daly, min(qaly) AS qaly,
    arg_min_null(family, (source_file, i)) AS family, arg_min_null(given, (source_file, i)) AS given,
    arg_min_null(prefix, (source_file, i)) AS prefix, arg_min_null(gender, (source_file, i)) AS gender,
    arg_min_null(marital, (source_file, i)) AS marital, arg_min_null(birth, (source_file, i)) AS birth,
    arg_min_null(multiple, (source_file, i)) AS multiple, arg_min_null(death, (source_file, i)) AS death,
    arg_min_null(line1, (source_file, i)) AS line1, arg_min_null(line2, (source_file, i)) AS line2,
    arg_min_null(line3, (source_file, i)) AS line3, arg_min_null(city, (source_file, i)) AS city,
    arg_min_null(state, (source_file, i)) AS state, arg_min_null(country, (source_file, i)) AS country,
    arg_min_null(postal, (source_file, i)) AS postal, arg_min_null(latitude, (source_file, i)) AS latitude,
    arg_min_null(longitude, (source_file, i)) AS longitude
  FROM per_entry
  GROUP BY patient_id
), dated AS (
  SELECT *,
    CASE WHEN regexp_matches(birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(birth, 1, 10) AS DATE)
         WHEN regexp_matches(birth, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(birth || '-01' AS DATE)
         WHEN regexp_matches(birth, '^[0-9]{4}$') THEN TRY_CAST(birth || '-01-01' AS DATE) END AS birth_dt,
    CASE WHEN regexp_matches(death, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(death, 1, 10) AS DATE)
         WHEN regexp_matches(death, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(death || '-01' AS DATE)
         WHEN regexp_matches(death, '^[0-9]{4}$') THEN TRY_CAST(death || '-01-01' AS DATE) END AS death_dt
  FROM merged
)
SELECT
  patient_id,
  id_mrn AS patient_mrn,
  id_ssn AS patient_ssn,
  id_dl AS patient_drivers_license_num,
  id_passport AS patient_passport_num,
  replace(upper(family), 'ẞ', 'SS') AS patient_last_nm,
  replace(upper(given), 'ẞ', 'SS') AS patient_first_nm,
  replace(upper(prefix), 'ẞ', 'SS') AS patient_nm_prefix,
  replace(upper(gender), 'ẞ', 'SS') AS patient_sex,
  CASE birth_sex_code WHEN 'M' THEN 'MALE' WHEN 'F' THEN 'FEMALE' ELSE 'UNKNOWN' END AS patient_birth_sex,
  replace(upper(race), 'ẞ', 'SS') AS patient_core_race,
  replace(upper(ethnicity), 'ẞ', 'SS') AS patient_core_ethnicity,
  CASE marital WHEN 'M' THEN 'MARRIED' WHEN 'S' THEN 'SINGLE' ELSE replace(upper(marital), 'ẞ', 'SS') END AS patient_marital_status,
  birth_dt AS patient_birth_dt,
  replace(upper(coalesce(multiple, 'Unknown')), 'ẞ', 'SS') AS patient_multiple_birth_ind,
  replace(upper(birth_city), 'ẞ', 'SS') AS patient_birth_city,
  replace(upper(birth_country), 'ẞ', 'SS') AS patient_birth_country,
  replace(upper(birth_state), 'ẞ', 'SS') AS patient_birth_state,
  death_dt AS patient_death_dt,
  CASE WHEN death_dt IS NULL THEN 'UNKNOWN' ELSE 'TRUE' END AS patient_deceased_ind,
  replace(upper(maiden), 'ẞ', 'SS') AS patient_mothers_maiden_name,
  replace(upper(line1), 'ẞ', 'SS') AS patient_addr_line1,
  replace(upper(line2), 'ẞ', 'SS') AS patient_addr_line2,
  replace(upper(line3), 'ẞ', 'SS') AS patient_addr_line3,
  replace(upper(city), 'ẞ', 'SS') AS patient_city,
  replace(upper(state), 'ẞ', 'SS') AS patient_state,
  replace(upper(country), 'ẞ', 'SS') AS patient_country,
  postal AS patient_postal_cd,
  latitude AS patient_latitude,
  longitude AS patient_longitude,
  daly AS patient_disability_adjusted_life_years,
  qaly AS patient_quality_adjusted_life_years,
  CAST(1 AS INTEGER) AS patient_cnt
FROM dated
