-- Count and share of missing values in each extract column.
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
)
SELECT column_name, num_rows_missing, num_rows_missing / rows AS pct_rows_missing
FROM (
    UNPIVOT (SELECT count(*) AS rows,
           count(*) - count(id) AS id,
           count(*) - count(parcelid) AS parcelid,
           count(*) - count(airconditioningtypeid) AS airconditioningtypeid,
           count(*) - count(architecturalstyletypeid) AS architecturalstyletypeid,
           count(*) - count(basementsqft) AS basementsqft,
           count(*) - count(bathroomcnt) AS bathroomcnt,
           count(*) - count(bedroomcnt) AS bedroomcnt,
           count(*) - count(buildingclasstypeid) AS buildingclasstypeid,
           count(*) - count(buildingqualitytypeid) AS buildingqualitytypeid,
           count(*) - count(calculatedbathnbr) AS calculatedbathnbr,
           count(*) - count(calculatedfinishedsquarefeet) AS calculatedfinishedsquarefeet,
           count(*) - count(finishedsquarefeet12) AS finishedsquarefeet12,
           count(*) - count(fips) AS fips,
           count(*) - count(fullbathcnt) AS fullbathcnt,
           count(*) - count(garagecarcnt) AS garagecarcnt,
           count(*) - count(heatingorsystemtypeid) AS heatingorsystemtypeid,
           count(*) - count(latitude) AS latitude,
           count(*) - count(longitude) AS longitude,
           count(*) - count(lotsizesquarefeet) AS lotsizesquarefeet,
           count(*) - count(numberofstories) AS numberofstories,
           count(*) - count(poolcnt) AS poolcnt,
           count(*) - count(propertycountylandusecode) AS propertycountylandusecode,
           count(*) - count(propertylandusetypeid) AS propertylandusetypeid,
           count(*) - count(propertyzoningdesc) AS propertyzoningdesc,
           count(*) - count(rawcensustractandblock) AS rawcensustractandblock,
           count(*) - count(regionidcity) AS regionidcity,
           count(*) - count(regionidcounty) AS regionidcounty,
           count(*) - count(regionidzip) AS regionidzip,
           count(*) - count(roomcnt) AS roomcnt,
           count(*) - count(storytypeid) AS storytypeid,
           count(*) - count(typeconstructiontypeid) AS typeconstructiontypeid,
           count(*) - count(unitcnt) AS unitcnt,
           count(*) - count(yearbuilt) AS yearbuilt,
           count(*) - count(structuretaxvaluedollarcnt) AS structuretaxvaluedollarcnt,
           count(*) - count(taxvaluedollarcnt) AS taxvaluedollarcnt,
           count(*) - count(assessmentyear) AS assessmentyear,
           count(*) - count(landtaxvaluedollarcnt) AS landtaxvaluedollarcnt,
           count(*) - count(taxamount) AS taxamount,
           count(*) - count(taxdelinquencyflag) AS taxdelinquencyflag,
           count(*) - count(censustractandblock) AS censustractandblock,
           count(*) - count(prediction_id) AS prediction_id,
           count(*) - count(logerror) AS logerror,
           count(*) - count(transactiondate) AS transactiondate,
           count(*) - count(airconditioningdesc) AS airconditioningdesc,
           count(*) - count(architecturalstyledesc) AS architecturalstyledesc,
           count(*) - count(buildingclassdesc) AS buildingclassdesc,
           count(*) - count(heatingorsystemdesc) AS heatingorsystemdesc,
           count(*) - count(propertylandusedesc) AS propertylandusedesc,
           count(*) - count(storydesc) AS storydesc,
           count(*) - count(typeconstructiondesc) AS typeconstructiondesc
    FROM extract) ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE num_rows_missing
)
