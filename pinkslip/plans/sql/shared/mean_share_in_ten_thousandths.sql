-- The exact mean of percentage_laid_off, scaled so that its fourth decimal is the last whole digit.
(sum(percentage_laid_off::DECIMAL(30, 10)) * 10000)::DOUBLE / count(percentage_laid_off)
