-- Interpolated lower and upper quartiles and their range for every numeric prepared-home column.
-- DuckDB SQL over the source tables, registered as views under their names.
WITH props AS (
    -- properties: copies once, NaN as NULL
    SELECT DISTINCT
           id,
           parcelid,
           airconditioningtypeid,
           architecturalstyletypeid,
           CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END AS basementsqft,
           CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS bathroomcnt,
           CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS bedroomcnt,
           buildingclasstypeid,
           buildingqualitytypeid,
           CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END AS calculatedbathnbr,
           CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
           CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END AS finishedsquarefeet12,
           fips,
           CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END AS fullbathcnt,
           CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS garagecarcnt,
           heatingorsystemtypeid,
           latitude,
           longitude,
           CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS lotsizesquarefeet,
           CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END AS numberofstories,
           CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS poolcnt,
           propertycountylandusecode,
           propertylandusetypeid,
           propertyzoningdesc,
           CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END AS rawcensustractandblock,
           regionidcity,
           regionidcounty,
           regionidzip,
           CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END AS roomcnt,
           storytypeid,
           typeconstructiontypeid,
           CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS unitcnt,
           yearbuilt,
           CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
           CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
           assessmentyear,
           CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
           CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS taxamount,
           taxdelinquencyflag,
           censustractandblock
    FROM properties_2017
),
preds AS (
    SELECT DISTINCT id AS prediction_id, parcelid, CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror, transactiondate
    FROM predictions_2017
),
latest AS (
    SELECT parcelid, max(transactiondate) AS latest_date
    FROM preds
    WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
    GROUP BY parcelid
),
latest_preds AS (
    SELECT pr.* FROM preds pr JOIN latest l ON pr.parcelid = l.parcelid AND pr.transactiondate = l.latest_date
),
extract AS (
    SELECT p.*, lp.prediction_id, lp.logerror, lp.transactiondate, ac.airconditioningdesc, ast.architecturalstyledesc, bc.buildingclassdesc, hs.heatingorsystemdesc, lu.propertylandusedesc, st.storydesc, tc.typeconstructiondesc
    FROM props p
    JOIN latest_preds lp ON lp.parcelid = p.parcelid
    LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
    LEFT JOIN architecturalstyletype ast ON ast.architecturalstyletypeid = p.architecturalstyletypeid
    LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
    LEFT JOIN heatingorsystemtype hs ON hs.heatingorsystemtypeid = p.heatingorsystemtypeid
    LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
    LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
    LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
prepared AS (
    SELECT id, parcelid, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, calculatedfinishedsquarefeet, finishedsquarefeet12, fips, fullbathcnt, garagecarcnt, heatingorsystemtypeid, latitude / 1000000.0 AS latitude, longitude / 1000000.0 AS longitude, lotsizesquarefeet, numberofstories, poolcnt, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidcounty, regionidzip, roomcnt, storytypeid, typeconstructiontypeid, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, censustractandblock, prediction_id, logerror, transactiondate, airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc, propertylandusedesc, storydesc, typeconstructiondesc
    FROM extract
    WHERE bedroomcnt > 0 AND bathroomcnt > 0 AND propertylandusetypeid IN (260, 261, 262, 263, 264)
)
SELECT 'airconditioningtypeid' AS column_name, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.75) - quantile_cont(CAST(airconditioningtypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.75) - quantile_cont(CAST(architecturalstyletypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'basementsqft' AS column_name, quantile_cont(CAST(basementsqft AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(basementsqft AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(basementsqft AS DOUBLE), 0.75) - quantile_cont(CAST(basementsqft AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'bathroomcnt' AS column_name, quantile_cont(CAST(bathroomcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(bathroomcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(bathroomcnt AS DOUBLE), 0.75) - quantile_cont(CAST(bathroomcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'bedroomcnt' AS column_name, quantile_cont(CAST(bedroomcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(bedroomcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(bedroomcnt AS DOUBLE), 0.75) - quantile_cont(CAST(bedroomcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.75) - quantile_cont(CAST(buildingclasstypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.75) - quantile_cont(CAST(buildingqualitytypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, quantile_cont(CAST(calculatedbathnbr AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(calculatedbathnbr AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(calculatedbathnbr AS DOUBLE), 0.75) - quantile_cont(CAST(calculatedbathnbr AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, quantile_cont(CAST(calculatedfinishedsquarefeet AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(calculatedfinishedsquarefeet AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(calculatedfinishedsquarefeet AS DOUBLE), 0.75) - quantile_cont(CAST(calculatedfinishedsquarefeet AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, quantile_cont(CAST(finishedsquarefeet12 AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(finishedsquarefeet12 AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(finishedsquarefeet12 AS DOUBLE), 0.75) - quantile_cont(CAST(finishedsquarefeet12 AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'fips' AS column_name, quantile_cont(CAST(fips AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(fips AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(fips AS DOUBLE), 0.75) - quantile_cont(CAST(fips AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'fullbathcnt' AS column_name, quantile_cont(CAST(fullbathcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(fullbathcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(fullbathcnt AS DOUBLE), 0.75) - quantile_cont(CAST(fullbathcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'garagecarcnt' AS column_name, quantile_cont(CAST(garagecarcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(garagecarcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(garagecarcnt AS DOUBLE), 0.75) - quantile_cont(CAST(garagecarcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.75) - quantile_cont(CAST(heatingorsystemtypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'latitude' AS column_name, quantile_cont(CAST(latitude AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(latitude AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(latitude AS DOUBLE), 0.75) - quantile_cont(CAST(latitude AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'longitude' AS column_name, quantile_cont(CAST(longitude AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(longitude AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(longitude AS DOUBLE), 0.75) - quantile_cont(CAST(longitude AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, quantile_cont(CAST(lotsizesquarefeet AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(lotsizesquarefeet AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(lotsizesquarefeet AS DOUBLE), 0.75) - quantile_cont(CAST(lotsizesquarefeet AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'numberofstories' AS column_name, quantile_cont(CAST(numberofstories AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(numberofstories AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(numberofstories AS DOUBLE), 0.75) - quantile_cont(CAST(numberofstories AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'poolcnt' AS column_name, quantile_cont(CAST(poolcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(poolcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(poolcnt AS DOUBLE), 0.75) - quantile_cont(CAST(poolcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.75) - quantile_cont(CAST(propertylandusetypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, quantile_cont(CAST(rawcensustractandblock AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(rawcensustractandblock AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(rawcensustractandblock AS DOUBLE), 0.75) - quantile_cont(CAST(rawcensustractandblock AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'regionidcity' AS column_name, quantile_cont(CAST(regionidcity AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(regionidcity AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(regionidcity AS DOUBLE), 0.75) - quantile_cont(CAST(regionidcity AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'regionidcounty' AS column_name, quantile_cont(CAST(regionidcounty AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(regionidcounty AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(regionidcounty AS DOUBLE), 0.75) - quantile_cont(CAST(regionidcounty AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'regionidzip' AS column_name, quantile_cont(CAST(regionidzip AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(regionidzip AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(regionidzip AS DOUBLE), 0.75) - quantile_cont(CAST(regionidzip AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'roomcnt' AS column_name, quantile_cont(CAST(roomcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(roomcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(roomcnt AS DOUBLE), 0.75) - quantile_cont(CAST(roomcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'storytypeid' AS column_name, quantile_cont(CAST(storytypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(storytypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(storytypeid AS DOUBLE), 0.75) - quantile_cont(CAST(storytypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.75) - quantile_cont(CAST(typeconstructiontypeid AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'unitcnt' AS column_name, quantile_cont(CAST(unitcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(unitcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(unitcnt AS DOUBLE), 0.75) - quantile_cont(CAST(unitcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'yearbuilt' AS column_name, quantile_cont(CAST(yearbuilt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(yearbuilt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(yearbuilt AS DOUBLE), 0.75) - quantile_cont(CAST(yearbuilt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, quantile_cont(CAST(structuretaxvaluedollarcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(structuretaxvaluedollarcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(structuretaxvaluedollarcnt AS DOUBLE), 0.75) - quantile_cont(CAST(structuretaxvaluedollarcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, quantile_cont(CAST(taxvaluedollarcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(taxvaluedollarcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(taxvaluedollarcnt AS DOUBLE), 0.75) - quantile_cont(CAST(taxvaluedollarcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'assessmentyear' AS column_name, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(assessmentyear AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(assessmentyear AS DOUBLE), 0.75) - quantile_cont(CAST(assessmentyear AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, quantile_cont(CAST(landtaxvaluedollarcnt AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(landtaxvaluedollarcnt AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(landtaxvaluedollarcnt AS DOUBLE), 0.75) - quantile_cont(CAST(landtaxvaluedollarcnt AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'taxamount' AS column_name, quantile_cont(CAST(taxamount AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(taxamount AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(taxamount AS DOUBLE), 0.75) - quantile_cont(CAST(taxamount AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'censustractandblock' AS column_name, quantile_cont(CAST(censustractandblock AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(censustractandblock AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(censustractandblock AS DOUBLE), 0.75) - quantile_cont(CAST(censustractandblock AS DOUBLE), 0.25) AS iqr FROM prepared
UNION ALL
SELECT 'logerror' AS column_name, quantile_cont(CAST(logerror AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(logerror AS DOUBLE), 0.75) AS q3,
       quantile_cont(CAST(logerror AS DOUBLE), 0.75) - quantile_cont(CAST(logerror AS DOUBLE), 0.25) AS iqr FROM prepared
