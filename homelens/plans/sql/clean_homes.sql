-- Clean single-unit homes: derived features, outlier bounds, complete rows.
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
),
derived AS (
    SELECT *,
           CASE WHEN fips = 6037 THEN 1 ELSE 0 END AS LA,
           CASE WHEN fips = 6059 THEN 1 ELSE 0 END AS Orange,
           CASE WHEN fips = 6111 THEN 1 ELSE 0 END AS Ventura,
           2017 - yearbuilt AS age,
           taxamount / nullif(taxvaluedollarcnt, 0) AS taxrate,
           lotsizesquarefeet / 43560.0 AS acres,
           structuretaxvaluedollarcnt / nullif(calculatedfinishedsquarefeet, 0) AS structure_dollar_per_sqft,
           landtaxvaluedollarcnt / nullif(lotsizesquarefeet, 0) AS land_dollar_per_sqft,
           bedroomcnt / nullif(bathroomcnt, 0) AS bed_bath_ratio
    FROM prepared
),
clean AS (
    SELECT id, parcelid, prediction_id, fips, latitude, longitude, bedroomcnt, bathroomcnt,
           calculatedfinishedsquarefeet, lotsizesquarefeet, yearbuilt, regionidcity, roomcnt,
           structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount,
           LA, Orange, Ventura, age, taxrate, acres, structure_dollar_per_sqft, land_dollar_per_sqft,
           bed_bath_ratio, logerror, transactiondate
    FROM derived
    WHERE bedroomcnt <= 7 AND bathroomcnt <= 7 AND acres < 10 AND calculatedfinishedsquarefeet < 7000
      AND taxrate < 0.05 AND structure_dollar_per_sqft < 1001 AND land_dollar_per_sqft < 1501
      AND id IS NOT NULL AND parcelid IS NOT NULL AND prediction_id IS NOT NULL AND fips IS NOT NULL
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND yearbuilt IS NOT NULL
      AND regionidcity IS NOT NULL AND roomcnt IS NOT NULL AND structuretaxvaluedollarcnt IS NOT NULL
      AND taxvaluedollarcnt IS NOT NULL AND landtaxvaluedollarcnt IS NOT NULL AND taxamount IS NOT NULL
      AND logerror IS NOT NULL AND transactiondate IS NOT NULL AND lotsizesquarefeet IS NOT NULL
)
SELECT * FROM clean
